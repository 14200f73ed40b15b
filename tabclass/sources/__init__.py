"""Sources and sinks: declared-schema table reads, CSV files, CSV uploads, model artifacts
and the shared work folder that streaming checkpoints and written tables live in."""
