"""gaussfit: Gaussian radial-basis-function surface regression on Spark.

The library fits ``z = f(x, y)`` (or any ``f(features)``) with a Gaussian RBF
network trained by hybrid learning: k-means centres, root-mean-square unit
widths, and output weights by least squares through the origin.  Around the
model it offers the data work a surveying team needs: curating raw samples,
parsing delivered point files, validating and selecting saved models,
scoring, diagnostics and streaming ingestion.

Sub-packages:

* ``sources``    -- readers and writers: tables, delimited point files, the
                    saved-model layout, prediction exports.
* ``functions``  -- column expressions and the Arrow-batch numeric kernels.
* ``operators``  -- DataFrame-in / DataFrame-out building blocks.
* ``plans``      -- whole jobs over a folder of tables.
* ``streaming``  -- Structured Streaming versions of the ingestion and
                    scoring jobs.
"""

__all__ = ["RBFRegression", "RBFRegressionModel"]


def __getattr__(name):
    if name in __all__:
        from gaussfit import estimator

        return getattr(estimator, name)
    raise AttributeError(name)
