"""sparkrec: ratings analytics and recommenders as Spark DataFrame jobs.

The package turns a raw user-movie rating log into clean tables, profiles it,
samples and splits it, fits bias baselines, matrix factorizations, neighbourhood
models and multi-entity (per-cluster) factorizations, recommends, and evaluates
models by RMSE, Kendall's tau, NDCG, coverage and diversity.

Layout:

* ``sparkrec.sources``   -- schemas, readers, writers and the batch ingest job.
* ``sparkrec.functions`` -- column expressions shared by the operators.
* ``sparkrec.operators`` -- DataFrame-in, DataFrame-out operators.
* ``sparkrec.plans``     -- named jobs that read the tables and run operators.
* ``sparkrec.streaming`` -- Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
