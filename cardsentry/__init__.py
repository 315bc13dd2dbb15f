"""Card-transaction fraud analytics on Spark.

The package turns raw card transactions into per-transaction fraud features,
trains and compares classifiers on a temporal split, evaluates stored model
scores, tiers risk and builds alert digests.  Every public function takes and
returns Spark DataFrames so the work stays distributed.
"""

__all__ = ["session"]
