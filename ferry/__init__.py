"""ferry: migrate and audit legacy dBASE/FoxPro data with Spark.

Subpackages:
    sources    -- landing-area listing, dBASE header/record framing, saved run reports
    functions  -- Column-level decoders and SQL literal rendering
    operators  -- table-level jobs: landing decode, load/merge, quality, profiling,
                  normalization, schema evolution, audit tables, export
    plans      -- multi-stage jobs that chain operators (sync, normalize, migration run)
    streaming  -- Structured Streaming versions of the sync and the report monitor
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
