"""Column expressions. Everything here builds JVM-side Catalyst expressions, so
projections stay inside whole-stage code generation."""
