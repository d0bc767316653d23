"""An estimator that fits bins, dictionaries and a selection as one model."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasOutputCol, HasSeed
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roughselect.errors import InputError
from roughselect.functions.feature_sets import FeatureSet, feature_set
from roughselect.operators.encoding import Encoding
from roughselect.operators.records import Layout, filter_labelled
from roughselect.operators.selection import Settings, select
from roughselect.plans.parallelism import spread


def _make_param(name: str, doc: str, converter) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _SelectorParams(HasLabelCol, HasOutputCol, HasSeed):
    realsCol = _make_param(
        "realsCol", "array of the numeric features", TypeConverters.toString
    )
    catsCol = _make_param(
        "catsCol", "array of the categorical features", TypeConverters.toString
    )
    nBlocks = _make_param(
        "nBlocks", "blocks of features per iteration", TypeConverters.toInt
    )
    nIterations = _make_param(
        "nIterations", "iterations that must all agree", TypeConverters.toInt
    )
    nBuckets = _make_param(
        "nBuckets", "equal-width bins per numeric feature", TypeConverters.toInt
    )
    remainder = _make_param(
        "remainder", "'drop' or 'spread' leftover features", TypeConverters.toString
    )
    includeFull = _make_param(
        "includeFull", "a block may keep all features", TypeConverters.toBoolean
    )

    def __init__(self) -> None:
        super().__init__()
        defaults = Settings()
        self._setDefault(
            outputCol="codes",
            nBlocks=defaults.n_blocks,
            nIterations=defaults.n_iterations,
            nBuckets=defaults.n_buckets,
            seed=defaults.seed,
            remainder=defaults.remainder,
            includeFull=defaults.include_full,
        )

    @property
    def settings(self) -> Settings:
        names = (
            "nBlocks",
            "nIterations",
            "nBuckets",
            "seed",
            "remainder",
            "includeFull",
        )
        return Settings(*map(self.getOrDefault, names))

    def _inputs(self) -> tuple[Column, Column]:
        reals, cats = (
            F.col(self.getOrDefault(param)) if self.isDefined(param) else F.array()
            for param in (self.realsCol, self.catsCol)
        )
        return reals.cast("array<double>"), cats.cast("array<string>")


class RoughSetSelector(
    Estimator, _SelectorParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Selects among the entries of ``realsCol`` and then ``catsCol``; either may be left unset.

    The longest labelled array sets the number of features, and rows without a label are ignored.
    """

    def __init__(self, **params: object) -> None:
        super().__init__()
        self._set(**params)

    @classmethod
    def from_settings(cls, settings: Settings, **params: object) -> RoughSetSelector:
        return cls(
            nBlocks=settings.n_blocks,
            nIterations=settings.n_iterations,
            nBuckets=settings.n_buckets,
            seed=settings.seed,
            remainder=settings.remainder,
            includeFull=settings.include_full,
            **params,
        )

    def _fit(self, dataset: DataFrame) -> RoughSetSelectorModel:
        label = F.col(self.getLabelCol()).cast("string")
        records = filter_labelled(
            dataset.select(*self._inputs(), label).toDF("reals", "cats", "label")
        )
        widths = records.agg(
            F.max(F.array_size("reals")), F.max(F.array_size("cats"))
        ).first()
        layout = Layout(*(width or 0 for width in widths))
        if not layout.n_features:
            raise InputError("there are no labelled rows with features")
        self.settings.check(layout.n_features)
        encoding = Encoding.fit(records, layout, self.settings.n_buckets)
        selection = select(encoding.decision_table(spread(records)), self.settings)
        return self._copyValues(RoughSetSelectorModel(encoding, selection.features))


class RoughSetSelectorModel(Model, _SelectorParams, MLReadable, MLWritable):
    """Adds ``outputCol``: the codes of the selected features, in ascending order of feature."""

    selection = _make_param(
        "selection", "the selected features", TypeConverters.toListInt
    )

    def __init__(
        self, encoding: Encoding | None = None, features: FeatureSet = ()
    ) -> None:
        super().__init__()
        self.encoding = encoding
        self._set(selection=list(features))

    @property
    def features(self) -> FeatureSet:
        return feature_set(self.getOrDefault(self.selection))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        reals, cats = self._inputs()
        return self.encoding.with_codes(
            dataset, self.getOutputCol(), reals, cats, self.features
        )

    def write(self) -> _ModelWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> _ModelReader:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.encoding.save(self.sparkSession, f"{path}/encoding")


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> RoughSetSelectorModel:
        model = super().load(path)
        model.encoding = Encoding.load(self.sparkSession, f"{path}/encoding")
        return model
