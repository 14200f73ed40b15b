"""Logistic-regression scoring as Catalyst expressions.

A fitted classifier is a handful of numbers (K x d coefficients, K intercepts),
so scoring compiles them into literal arithmetic: no join, no shuffle, no Python
on the executors, and the whole projection stays inside generated code. The
parameters travel with the plan, which is how the model is "loaded once".

Scoring runs in two steps:

1. ``margins`` gives an ``array<double>`` of class margins per row
   (multinomial: ``w_k . x + b_k``; binomial: ``[0, w . x + b]``, whose softmax
   is ``(1 - sigmoid(m), sigmoid(m))``).
2. ``outcome`` turns margins and a label array into the predicted class (the
   first largest margin), its label, its softmax probability and the gap between
   the two largest probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabclass.functions.numeric import all_finite, is_finite


@dataclass(frozen=True)
class LinearClassifier:
    """Parameters of a multinomial or binomial logistic-regression classifier.

    Multinomial coefficients are K x d, row-major by class; binomial ones are d
    values for class 1 with a single intercept.
    """

    family: str
    feature_order: tuple[str, ...]
    labels: tuple[str, ...]
    coefficients: tuple[float, ...]
    intercepts: tuple[float, ...]
    model_id: int | None = None
    model_name: str | None = None
    version: int | None = None

    @property
    def n_classes(self) -> int:
        return len(self.labels)

    @property
    def n_features(self) -> int:
        return len(self.feature_order)

    def coefficient(self, class_index: int, position: int) -> float:
        if self.family == "binomial":
            return self.coefficients[position]
        return self.coefficients[class_index * self.n_features + position]

    def intercept(self, class_index: int) -> float:
        if self.family == "binomial":
            return self.intercepts[0]
        return self.intercepts[class_index]

    def usable(self, inputs: Mapping[str, Column]) -> Column:
        """Rows this model can score: every input it uses is finite."""
        return all_finite(inputs[f] for f in self.feature_order)

    def margins(self, inputs: Mapping[str, Column]) -> Column:
        x = [inputs[f] for f in self.feature_order]

        def linear(weights: Sequence[float], bias: float) -> Column:
            terms = [F.lit(float(w)) * xi for w, xi in zip(weights, x)]
            return reduce(lambda a, b: a + b, terms, F.lit(float(bias)))

        d = self.n_features
        if self.family == "binomial":
            return F.array(F.lit(0.0), linear(self.coefficients[:d], self.intercepts[0]))
        return F.array(
            *[
                linear(self.coefficients[k * d : (k + 1) * d], self.intercepts[k])
                for k in range(self.n_classes)
            ]
        )

    def label_array(self) -> Column:
        return F.array(*[F.lit(label) for label in self.labels])


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often ``use`` names it.

    It also keeps generated code short. The JVM never compiles a method of more than 8,000
    bytes, and a row that such a method scores takes several times as long.
    """
    return F.transform(F.array(value), use)[0]


def softmax_terms(margins: Column, max_classes: int) -> tuple[Column, list[Column]]:
    """The largest margin and exp(m_k - max) for k < max_classes (null past the end)."""
    top = F.array_max(margins)
    terms = [F.exp(F.try_element_at(margins, F.lit(k + 1)) - top) for k in range(max_classes)]
    return top, terms


def outcome(margins: Column, labels: Column, max_classes: int) -> Column:
    """struct(prediction int, predicted_label string, probability double, gap double)."""

    def judged(top: Column) -> Column:
        terms = F.transform(margins, lambda margin: F.exp(margin - top))
        total = F.aggregate(terms, F.lit(0.0), lambda before, term: before + F.coalesce(term, F.lit(0.0)))
        second = F.exp(F.try_element_at(F.sort_array(margins, asc=False), F.lit(2)) - top)
        prediction = (F.array_position(margins, top) - 1).cast("int")
        return computed_once(total, lambda denominator: F.struct(
            prediction.alias("prediction"),
            F.try_element_at(labels, prediction + 1).alias("predicted_label"),
            (F.lit(1.0) / denominator).alias("probability"),
            ((F.lit(1.0) - second) / denominator).alias("gap"),
        ))

    return computed_once(F.array_max(margins), judged)


def class_probability(margins: Column, class_index: Column, max_classes: int) -> Column:
    """Softmax probability of the class at ``class_index`` (0-based)."""
    top, terms = softmax_terms(margins, max_classes)
    denominator = reduce(lambda a, b: a + b, [F.coalesce(t, F.lit(0.0)) for t in terms])
    return F.exp(F.try_element_at(margins, class_index + 1) - top) / denominator


class ModelTable:
    """Many classifiers compiled into a few literal maps keyed by model id.

    Every model's coefficients are laid out in one canonical feature order
    (``features``) and padded to the largest class count, with zeros for
    features a model does not use. Scoring a row with the model its
    ``model_id`` column names is then a fixed amount of generated code — one
    map lookup and ``max_classes x len(features)`` multiply-adds — however
    many models the table holds.
    """

    def __init__(self, models: Sequence[LinearClassifier], features: Sequence[str]):
        self.models = list(models)
        self.features = tuple(features)
        self.max_classes = max([m.n_classes for m in self.models], default=1)
        d = len(self.features)
        weights, biases, sizes, labels = [], [], [], []
        for m in self.models:
            w = [0.0] * (self.max_classes * d)
            b = [0.0] * self.max_classes
            rows = [1] if m.family == "binomial" else range(m.n_classes)
            for k in rows:
                b[k] = float(m.intercept(k))
                for j, f in enumerate(m.feature_order):
                    w[k * d + self.features.index(f)] = float(m.coefficient(k, j))
            weights.append((m.model_id, w))
            biases.append((m.model_id, b))
            sizes.append((m.model_id, m.n_classes))
            labels.append((m.model_id, list(m.labels)))
        self._weights = _map_literal(weights, lambda v: F.array(*[F.lit(x) for x in v]))
        self._biases = _map_literal(biases, lambda v: F.array(*[F.lit(x) for x in v]))
        self._sizes = _map_literal(sizes, F.lit)
        self._labels = _map_literal(labels, lambda v: F.array(*[F.lit(x) for x in v]))

    def parameters(self, model_id: Column) -> list[Column]:
        """Columns ``_w``, ``_b``, ``_k``, ``_labels`` of the named model; select them
        in their own projection so the lookups run once per row."""
        if not self.models:
            return [
                F.lit(None).cast("array<double>").alias("_w"),
                F.lit(None).cast("array<double>").alias("_b"),
                F.lit(None).cast("int").alias("_k"),
                F.lit(None).cast("array<string>").alias("_labels"),
            ]
        return [
            F.try_element_at(self._weights, model_id).alias("_w"),
            F.try_element_at(self._biases, model_id).alias("_b"),
            F.try_element_at(self._sizes, model_id).alias("_k"),
            F.try_element_at(self._labels, model_id).alias("_labels"),
        ]

    def margins(self, inputs: Mapping[str, Column]) -> Column:
        return padded_margins(inputs, self.features, self.max_classes)


def padded_margins(inputs: Mapping[str, Column], features: Sequence[str], max_classes: int, prefix: str = "_") -> Column:
    """Margins from padded parameter columns ``_w``, ``_b`` and ``_k`` (or those with another prefix); inputs a
    model does not use are taken as 0 so that they cannot turn its margins into NaN."""
    d = len(features)
    x = [F.when(is_finite(inputs[f]), inputs[f]).otherwise(F.lit(0.0)) for f in features]
    w, b = F.col(f"{prefix}w"), F.col(f"{prefix}b")

    def margins(x: Column) -> Column:
        per_class = [reduce(lambda a, c: a + c, [w[k * d + j] * x[j] for j in range(d)], b[k]) for k in range(max_classes)]
        return F.slice(F.array(*per_class), 1, F.col(f"{prefix}k"))

    return computed_once(F.array(*x), margins)


def padded_parameters(features: Sequence[str], max_classes: int) -> list[Column]:
    """The ``_w``, ``_b``, ``_k`` and ``_labels`` columns of ``ModelTable``, computed
    on the executors from a registry row (family, feature_order, labels,
    coefficients, intercepts) instead of being compiled into the plan."""
    binomial = F.col("family") == F.lit("binomial")
    n_classes = F.size("labels")
    width = F.size("feature_order")
    zero = F.lit(0.0)

    def weight(k: int, f: str) -> Column:
        pos = F.array_position("feature_order", F.lit(f)).cast("int")
        used = pos > F.lit(0)
        multinomial = F.when(used & (F.lit(k) < n_classes), F.try_element_at("coefficients", F.lit(k) * width + pos))
        value = F.when(binomial, F.when(used & F.lit(k == 1), F.try_element_at("coefficients", pos))).otherwise(multinomial)
        return F.coalesce(value.cast("double"), zero)

    def bias(k: int) -> Column:
        multinomial = F.when(F.lit(k) < n_classes, F.try_element_at("intercepts", F.lit(k + 1)))
        value = F.when(binomial, F.when(F.lit(k == 1), F.try_element_at("intercepts", F.lit(1)))).otherwise(multinomial)
        return F.coalesce(value.cast("double"), zero)

    return [
        F.array(*[weight(k, f) for k in range(max_classes) for f in features]).alias("_w"),
        F.array(*[bias(k) for k in range(max_classes)]).alias("_b"),
        n_classes.alias("_k"),
        F.col("labels").alias("_labels"),
    ]


def _map_literal(pairs, value) -> Column | None:
    flat = [x for k, v in pairs for x in (F.lit(k), value(v))]
    return F.create_map(*flat) if flat else None
