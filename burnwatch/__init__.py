"""burnwatch: Spark jobs that turn employee-wellbeing survey exports and survey-answer
messages into burnout-risk tables, models, scores and evaluation reports.

Subpackages:
    sources    -- readers for survey exports, stored tables, listings and JSON lines
    sinks      -- keyed and append-only table writers, CSV and JSON-lines writers
    functions  -- column expressions (flags, sleep bands, payload decoding, scoring)
    operators  -- DataFrame -> DataFrame building blocks (conforming, dedupe, ranking,
                  quantiles, metrics, features, logistic fit)
    plans      -- the batch, training, scoring and reporting jobs built from them
    streaming  -- Structured Streaming jobs over the survey-answer topic
"""

__version__ = "0.1.0"
