"""cohortlens: multi-cohort biomarker preparation and evaluation on Spark.

The package turns raw assay exports from several studies into one labelled,
cleaned and standardised sample-by-feature matrix, trains classifiers under
leave-one-study-out and holdout protocols, and computes exact evaluation
metrics per model, cohort and demographic subgroup.

Layout:

* ``sources``   -- registry, file manifest and text-line readers (exports,
                   metadata, search responses, run reports) and sinks.
* ``functions`` -- column-expression building blocks (text splitting,
                   numeric parsing, label rules, name rules).
* ``operators`` -- DataFrame-to-DataFrame steps (cleaning, combining, splits,
                   models, metrics).
* ``plans``     -- the four preparation profiles and the model-run plans.
* ``jobs``      -- one function per named job, taking ``(spark, data_dir)``.
"""

__all__ = ["session", "jobs"]
