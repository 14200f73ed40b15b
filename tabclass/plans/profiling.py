"""Profiling and curation jobs over the measurements table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabclass.operators import profiling as prof
from tabclass.operators.curation import CURATED_COLUMNS, latest_per_specimen, merge_latest
from tabclass.sources.tables import read_table
from tabclass.sources.versions import newest_version
from tabclass.sources.workspace import fresh_dir


def _measurements(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "measurements")


def feature_summary_by_class(spark: SparkSession, root: str) -> DataFrame:
    return prof.summary_by_class(_measurements(spark, root))


def approx_feature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return prof.quartiles_by_class(_measurements(spark, root))


def class_balance_by_site(spark: SparkSession, root: str) -> DataFrame:
    return prof.balance_by_site(_measurements(spark, root))


def duplicate_measurements(spark: SparkSession, root: str) -> DataFrame:
    return prof.exact_duplicates(_measurements(spark, root))


def invalid_measurement_report(spark: SparkSession, root: str) -> DataFrame:
    return prof.invalid_rows(_measurements(spark, root))


def upsert_latest_measurements(spark: SparkSession, root: str, curated: str | None = None) -> DataFrame:
    """Maintain the curated table: merge the measurements into it, keeping the
    latest version of every specimen.

    The table at ``curated`` keeps its versions in folders of their own. The newest
    is merged with the new rows and written as the next one, which readers see only
    once it is complete; without any, the first version is written. Merging is
    idempotent: rerunning with the same rows changes nothing.
    """
    updates = _measurements(spark, root).select(*CURATED_COLUMNS)
    curated = curated or fresh_dir(spark, "curated-measurements")
    current, version = newest_version(spark, curated)
    merged = latest_per_specimen(updates) if current is None else merge_latest(current, updates)
    merged.write.parquet(f"{curated}/version={version + 1}")
    return newest_version(spark, curated)[0].select(*CURATED_COLUMNS)


# Reference SQL (DuckDB) stating what the profiling jobs return.

_LONG_MEASUREMENTS_SQL = """
SELECT species, 'sepal_length' AS feature, sepal_length AS value FROM measurements UNION ALL
SELECT species, 'sepal_width', sepal_width FROM measurements UNION ALL
SELECT species, 'petal_length', petal_length FROM measurements UNION ALL
SELECT species, 'petal_width', petal_width FROM measurements
"""

FEATURE_SUMMARY_BY_CLASS_SQL = f"""
WITH long AS ({_LONG_MEASUREMENTS_SQL}),
groups AS (SELECT DISTINCT species, feature FROM long),
finite AS (SELECT * FROM long WHERE isfinite(value))
SELECT g.species, g.feature, count(f.value) AS n, avg(f.value) AS mean,
       CASE WHEN count(f.value) >= 2 THEN stddev_samp(f.value) END AS std,
       min(f.value) AS min, max(f.value) AS max
FROM groups g LEFT JOIN finite f ON g.species IS NOT DISTINCT FROM f.species AND g.feature = f.feature
GROUP BY g.species, g.feature
"""

CLASS_BALANCE_BY_SITE_SQL = """
SELECT site, species, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY site) AS share
FROM measurements GROUP BY site, species
"""

DUPLICATE_MEASUREMENTS_SQL = """
SELECT sample_id, site, recorded_at, sepal_length, sepal_width, petal_length, petal_width, species, source_file,
       count(*) AS copies
FROM measurements GROUP BY ALL HAVING count(*) > 1
"""

INVALID_MEASUREMENT_REPORT_SQL = """
SELECT sample_id, recorded_at, problems FROM (
  SELECT sample_id, recorded_at, list_filter([
    CASE WHEN species IS NULL THEN 'null_label' END,
    CASE WHEN sepal_length IS NULL OR sepal_width IS NULL OR petal_length IS NULL OR petal_width IS NULL
         THEN 'null_measurement' END,
    CASE WHEN coalesce(isnan(sepal_length), false) OR coalesce(isnan(sepal_width), false)
           OR coalesce(isnan(petal_length), false) OR coalesce(isnan(petal_width), false)
         THEN 'nan_measurement' END,
    CASE WHEN coalesce(isinf(sepal_length), false) OR coalesce(isinf(sepal_width), false)
           OR coalesce(isinf(petal_length), false) OR coalesce(isinf(petal_width), false)
         THEN 'infinite_measurement' END,
    CASE WHEN coalesce(isfinite(sepal_length) AND sepal_length <= 0, false)
           OR coalesce(isfinite(sepal_width) AND sepal_width <= 0, false)
           OR coalesce(isfinite(petal_length) AND petal_length <= 0, false)
           OR coalesce(isfinite(petal_width) AND petal_width <= 0, false)
         THEN 'nonpositive_measurement' END
  ], lambda p: p IS NOT NULL) AS problems
  FROM measurements)
WHERE len(problems) > 0
"""

UPSERT_LATEST_MEASUREMENTS_SQL = """
SELECT sample_id, site, recorded_at, sepal_length, sepal_width, petal_length, petal_width, species, source_file
FROM (SELECT *, row_number() OVER (PARTITION BY sample_id
                                   ORDER BY recorded_at DESC, species DESC NULLS LAST,
                                            site DESC NULLS LAST, sepal_length DESC NULLS LAST,
                                            sepal_width DESC NULLS LAST, petal_length DESC NULLS LAST,
                                            petal_width DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
      FROM measurements)
WHERE rn = 1
"""
