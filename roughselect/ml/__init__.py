"""Feature selection as a ``pyspark.ml`` stage, and classifiers to evaluate selected features."""

from roughselect.ml.selector import RoughSetSelector, RoughSetSelectorModel

__all__ = ["RoughSetSelector", "RoughSetSelectorModel"]
