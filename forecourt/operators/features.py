"""Build a design matrix: validate, split and encode, fitting encoders on training rows only."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.categories import category, level_rank
from forecourt.functions.dates import parse_date
from forecourt.functions.draws import DEFAULT_SEED
from forecourt.functions.names import as_column
from forecourt.functions.numeric import is_finite
from forecourt.operators.encoding import (
    CALENDAR,
    LabelCodes,
    OneHot,
    ScalingParams,
    assemble_features,
    add_date_parts,
    has_calendar_columns,
)
from forecourt.operators.lookup import Lookup, collect_if_small
from forecourt.operators.sampling import TEST, TEST_SHARE, TRAIN, train_test_split
from forecourt.operators.validation import (
    Checks,
    Levels,
    ValidationResult,
    require_columns,
    validate_rows,
)
from forecourt.runtime import materialize, repartition_small_scan
from forecourt.sources.store import (
    PipelinePersistenceMixin,
    load_artifact,
    save_artifact,
)

ENCODER_KIND = "feature encoder"


@dataclass(frozen=True)
class FeatureSpec:
    """The role of each input column in feature encoding.

    Features are, in order: the ``one_hot`` column's indicators, the ``ordinals``' ranks, the
    ``coded`` column's label code, and the standardised ``measures``, year and month. The ``date``
    column holds dates, timestamps, or strings in ``date_format`` (strict ISO by default).
    """

    key: str
    target: str
    date: str
    one_hot: str
    ordinals: Levels
    coded: str
    measures: Sequence[str]
    date_format: str | None = None

    @property
    def inputs(self) -> list[str]:
        return [self.coded, self.one_hot, *self.ordinals, *self.measures]

    @property
    def scaled(self) -> list[str]:
        return [*self.measures, *CALENDAR]

    def time_columns(self, df: DataFrame) -> list[str]:
        """Return the source columns for the year and month features."""
        return list(CALENDAR) if has_calendar_columns(df) else [self.date]

    def with_calendar(self, df: DataFrame) -> DataFrame:
        return add_date_parts(df, self.date, self.date_format)

    def day(self, df: DataFrame) -> Column:
        """Return the parsed date, falling back to the first day of the row's year and month."""
        require_columns(df, self.time_columns(df))
        date_exprs = (
            [parse_date(self.date, self.date_format)] if self.date in df.columns else []
        )
        if has_calendar_columns(df):
            date_parts = (F.col(name).try_cast("int") for name in CALENDAR)
            date_exprs.append(parse_date(F.format_string("%04d-%02d-01", *date_parts)))
        return F.coalesce(*date_exprs)

    def checks(self, df: DataFrame, for_training: bool = True) -> Checks:
        """Build the row-level checks for encoding. Fail fast if a required column is missing."""
        training_cols = [self.key, self.target] if for_training else []
        require_columns(df, [*training_cols, *self.time_columns(df), *self.inputs])
        checks = {self.key: F.isnotnull(self.key)} if for_training else {}
        if has_calendar_columns(df):
            checks |= {name: is_finite(name) for name in CALENDAR}
        else:
            checks[self.date] = parse_date(self.date, self.date_format).isNotNull()
        checks |= {
            name: as_column(name).isin(*levels)
            for name, levels in self.ordinals.items()
        }
        return checks | {
            name: is_finite(name) for name in [*self.measures, *training_cols[1:]]
        }


class FeatureEncoder(Estimator):
    """Fits vocabularies and scaling parameters in a single scan of validated training rows."""

    def __init__(self, spec: FeatureSpec):
        super().__init__()
        self.spec = spec

    def transform(self, df: DataFrame) -> DataFrame:
        raise RuntimeError("The encoder is not fitted; use the result of fit()")

    def _fit(self, dataset: DataFrame) -> FittedEncoder:
        spec = self.spec
        category_cols = {name: category(name) for name in (spec.one_hot, spec.coded)}
        scaling_aggs = F.array(*map(ScalingParams.aggregate, spec.scaled))
        summary_df = (
            spec.with_calendar(dataset)
            .withColumns(category_cols)
            .groupingSets([[spec.one_hot], [spec.coded], []], *category_cols)
            .agg(F.count("*").alias("n_rows"), scaling_aggs.alias("scalings"))
        )
        if (collected := collect_if_small(summary_df)) is not None:
            vocabularies = {
                name: collected[name].drop_null().to_pylist() for name in category_cols
            }
            global_stats = [
                row
                for row in collected.to_pylist()
                if all(row[name] is None for name in category_cols)
            ]
            one_hot = OneHot.of(spec.one_hot, vocabularies[spec.one_hot])
            codes = LabelCodes.of(
                dataset.sparkSession, spec.coded, vocabularies[spec.coded]
            )
        else:
            summary_df = materialize(summary_df)
            global_stats = summary_df.filter(
                F.isnull(spec.one_hot) & F.isnull(spec.coded)
            ).collect()
            one_hot = OneHot.fit(summary_df.dropna(subset=spec.one_hot), spec.one_hot)
            codes = LabelCodes.fit(summary_df.dropna(subset=spec.coded), spec.coded)
        if not global_stats:
            raise ValueError("No usable training row remains")
        params = (
            ScalingParams(stats["mean"], stats["deviation"])
            for stats in global_stats[0]["scalings"]
        )
        scaling = dict(zip(spec.scaled, params))
        return FittedEncoder(spec, one_hot, codes, scaling, global_stats[0]["n_rows"])


class FittedEncoder(Model, PipelinePersistenceMixin):
    """A fitted encoder. ``transform`` keeps the raw columns of validated rows and adds three more.

    ``features`` is the model input vector, ``encoded`` is a struct of the same values, and
    ``unseen_<coded column>`` flags rows that were assigned the fallback code.
    """

    def __init__(
        self,
        spec: FeatureSpec,
        one_hot: OneHot,
        codes: LabelCodes,
        scaling: Mapping[str, ScalingParams],
        n_train: int,
    ):
        super().__init__()
        self.spec = spec
        self.one_hot = one_hot
        self.codes = codes
        self.scaling = scaling
        self.n_train = n_train
        self._outputs = self._output_columns()

    @property
    def feature_names(self) -> list[str]:
        return [
            *self.one_hot.names,
            *self.spec.ordinals,
            self.spec.coded,
            *self.spec.scaled,
        ]

    @property
    def code_index(self) -> int:
        """The index of the label code in the feature vector."""
        return self.feature_names.index(self.spec.coded)

    def _output_columns(self) -> tuple[Column, Column]:
        spec, flags = self.spec, self.one_hot.flags()
        feature_exprs = {
            name: level_rank(name, levels) for name, levels in spec.ordinals.items()
        }
        feature_exprs[spec.coded] = F.col("_label_code")
        for name, (mean, stddev) in self.scaling.items():
            feature_exprs[name] = (as_column(name) - mean) / stddev
        encoded = F.struct(
            F.array(*flags).cast("array<int>").alias(f"{spec.one_hot}_flags"),
            *(expr.alias(name) for name, expr in feature_exprs.items()),
        )
        features = assemble_features(
            dict(zip(self.one_hot.names, flags)) | feature_exprs
        )
        return encoded.alias("encoded"), features

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df = self.spec.with_calendar(dataset.drop("encoded", "features"))
        encoded_df = self.codes.apply(df, "_label_code", f"unseen_{self.spec.coded}")
        return encoded_df.select("*", *self._outputs).drop("_label_code")

    def save(self, path: str) -> str:
        """Save the encoder state and return the name of the saved version."""
        state = {
            "spec": asdict(self.spec),
            "feature_names": self.feature_names,
            "one_hot_vocabulary": list(self.one_hot.vocabulary),
            "n_codes": self.codes.size,
            "fallback_code": self.codes.fallback,
            "scaling": {
                name: scaling._asdict() for name, scaling in self.scaling.items()
            },
            "n_train": self.n_train,
        }
        codes_df = self.codes.codes.table
        return save_artifact(
            codes_df.sparkSession, path, ENCODER_KIND, state, {"codes": codes_df}
        )

    @classmethod
    def load(cls, path: str, version: str | None = None) -> FittedEncoder:
        artifact = load_artifact(SparkSession.active(), path, ENCODER_KIND, version)
        state = artifact.state
        spec = FeatureSpec(**artifact.state["spec"])
        codes = Lookup.of(artifact.table("codes"), ["_category"])
        return cls(
            spec,
            OneHot(spec.one_hot, state["one_hot_vocabulary"]),
            LabelCodes(spec.coded, codes, state["n_codes"]),
            {
                name: ScalingParams(**fields)
                for name, fields in state["scaling"].items()
            },
            state["n_train"],
        )


@dataclass(frozen=True)
class DesignMatrix:
    """Encoded valid ``rows`` with ``split`` and ``label``, plus rejected rows in ``unusable``."""

    encoder: FittedEncoder
    rows: DataFrame
    unusable: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(F.col("split") == TRAIN)

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("split") == TEST)


def validate_and_split(
    df: DataFrame,
    spec: FeatureSpec,
    test_fraction: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> ValidationResult:
    """Return valid rows with their inputs, ``label`` and ``split``, and invalid rows separately."""
    valid_df, invalid_df = validate_rows(df, spec.checks(df))
    time_cols = [name for name in (spec.date, *CALENDAR) if name in df.columns]
    label = as_column(spec.target).cast("double").alias("label")
    labelled_df = valid_df.select(spec.key, *time_cols, *spec.inputs, label)
    return ValidationResult(
        train_test_split(labelled_df, spec.key, test_fraction, seed), invalid_df
    )


def fit_features(
    df: DataFrame,
    spec: FeatureSpec,
    test_fraction: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
    checkpoint: bool = False,
) -> DesignMatrix:
    """Validate and split raw rows, fit the encoder on the training split and encode both splits.

    Set ``checkpoint`` to compute the validation and split only once, which speeds up training.
    """
    df = repartition_small_scan(df) if checkpoint else df
    valid_df, invalid_df = validate_and_split(df, spec, test_fraction, seed)
    if checkpoint:
        valid_df = materialize(spec.with_calendar(valid_df))
    encoder = FeatureEncoder(spec).fit(valid_df.filter(F.col("split") == TRAIN))
    return DesignMatrix(encoder, encoder.transform(valid_df), invalid_df)


def split_summary(design: DesignMatrix) -> DataFrame:
    """Return the row count, feature count and label range of each split."""
    return design.rows.groupBy("split").agg(
        F.count("*").alias("n"),
        F.lit(len(design.encoder.feature_names)).alias("n_features"),
        F.min("label").alias("min_label"),
        F.max("label").alias("max_label"),
    )
