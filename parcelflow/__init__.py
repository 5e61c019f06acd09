"""parcelflow: a Spark-native daily batch for delivery-logistics data.

The package turns raw delivery, event and snapshot feeds into cleaned,
typed batches, stages them by key so any day can be reloaded safely,
builds a star schema with daily and zone marts, runs a data-quality
suite and answers operational reports — all as DataFrame plans.

Layout:
    functions/  column expressions (parsing, rounding, derived measures)
    operators/  reusable DataFrame operators (dedupe, sized joins, upsert,
                quality checks, sketches, graph and model fitting)
    sources/    readers and writers at the edges (feeds, landing zone, API pages)
    plans/      the jobs: transform, staging, models, marts, reports, pipeline
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
