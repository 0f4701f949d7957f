"""Predict claim outcomes with smoothed target encoding and a generalised linear model.

For each categorical factor, such as the payer or the provider, a claim's peers are the training
claims with the same value, or *level*. Their deviation from the global mean label is one feature
of the model. A level with few claims is shrunk towards its parent group, or *family*: a provider
towards its specialty, a payer towards its type, a diagnosis towards its category.

Peer totals are stored in a table and joined, so the model supports any number of providers with
only a few features. Dimension tables are joined to those totals, never to the claims.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    exp,
    floor,
    greatest,
    inline,
    isnotnull,
    lit,
    log1p,
    log2,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from claimloom.functions.claims import submission_lag_days
from claimloom.functions.measures import alias_columns, row_count
from claimloom.operators.joins import lookup, lookup_small
from claimloom.session import cached, checkpoint
from claimloom.sources import files
from claimloom.sources.tables import Table

# Peer group size at which the observed effect and the prior have equal weight.
SMOOTHING_CLAIMS = 40

# Training claims are encoded out-of-fold. Leave-one-out encoding would leak the target: within a
# level, the leave-one-out mean decreases as the claim's own label increases.
FOLDS = 5

# Floating-point sums across partitions vary slightly between runs. Round for reproducibility.
DECIMALS = 6

# Maps each hierarchical factor to its dimension table and family column.
_FACTOR_HIERARCHY = {
    "provider_id": ("providers", "specialty"),
    "payer_id": ("payers", "payer_type"),
    "icd10_code": ("diagnosis_codes", "category"),
}

_RIDGE_PENALTY = 1e-6

# The solver converges quadratically, so a step this small leaves a negligible error.
_CONVERGENCE_TOLERANCE = 1e-3


class ModelSpec(NamedTuple):
    """A model's categorical and numeric features. Set ``binary`` for a 0/1 label."""

    factors: Sequence[str]
    numbers: Sequence[str] = ()
    binary: bool = False

    @property
    def inputs(self) -> list[str]:
        """The feature columns of the regression."""
        return [*(f"{factor}_effect" for factor in self.factors), *self.numbers]


def _with_derived_features(claims: DataFrame) -> DataFrame:
    """Add derived categorical and numeric features, all available at submission time."""
    return claims.withColumns(
        {
            "payer_and_type": concat_ws("/", "payer_id", "claim_type"),
            "filing_delay": floor(log2(greatest(submission_lag_days(), lit(1)))),
            "log_amount": log1p(F.abs("claim_amount")),
        }
    )


def _level_hash(factor: str) -> Column:
    """Hash the factor's value for a faster join key than a string. Null is its own level."""
    return xxhash64(col(factor).cast("string")).alias("level")


def _fold_id() -> Column:
    return pmod(xxhash64("claim_id"), FOLDS).cast("int")


def _totals(condition: Column) -> list[Column]:
    peer_count, peer_sum = (
        F.sum(when(condition, col(name))) for name in ("peers", "peer_sum")
    )
    return alias_columns(
        peers=zeroifnull(peer_count), peer_sum=zeroifnull(F.round(peer_sum, DECIMALS))
    )


def _level_totals(
    train_df: DataFrame, factors: Sequence[str], dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the family, overall totals and per-fold totals of each training or dimension level."""
    levels = {
        factor: (lit(factor).alias("factor"), _level_hash(factor)) for factor in factors
    }
    exploded_levels = inline(array(*(struct(*pair) for pair in levels.values())))
    subtotals = (
        train_df.select("label", _fold_id().alias("fold"), exploded_levels)
        .groupBy("factor", "level", "fold")
        .agg(
            *alias_columns(
                peers=row_count(),
                peer_sum=F.sum("label"),
                family=lit(None).cast("string"),
            )
        )
    )
    for factor, (dimension, family_col) in _FACTOR_HIERARCHY.items():
        if factor in factors and dimension in dimensions:
            dim_levels = dimensions[dimension].select(
                *levels[factor], col(family_col).alias("family")
            )
            subtotals = subtotals.unionByName(dim_levels, allowMissingColumns=True)
    fold_totals = array(
        *(struct(*_totals(col("fold") == fold)) for fold in range(FOLDS))
    )
    return subtotals.groupBy("factor", "level").agg(
        *_totals(lit(True)), *alias_columns(folds=fold_totals, family=F.min("family"))
    )


def _smoothed_effect(
    peer_count: Column, peer_sum: Column, mean: float, prior: Column
) -> Column:
    """Return the peer group's deviation from the mean, shrunk towards ``prior`` if it is small."""
    return (peer_sum - peer_count * mean + SMOOTHING_CLAIMS * prior) / (
        peer_count + SMOOTHING_CLAIMS
    )


def _with_family_effect(totals: DataFrame, mean: float) -> DataFrame:
    effect = F.round(
        _smoothed_effect(F.sum("peers"), F.sum("peer_sum"), mean, lit(0)), DECIMALS
    )
    family_effects = totals.groupBy("factor", "family").agg(
        effect.alias("family_effect")
    )
    return lookup_small(
        totals, family_effects, ["factor", "family"], spread_by="level"
    ).fillna(0)


def _with_effects(
    claims: DataFrame, spec: ModelSpec, totals: Table, mean: float, trained_on: bool
) -> DataFrame:
    """Add each factor's target-encoded effect. With ``trained_on``, encode claims out-of-fold."""
    peer_count = col("peers")
    peer_sum = col("peer_sum")
    if trained_on:
        own_fold = col("folds")[_fold_id()]
        peer_count = peer_count - own_fold["peers"]
        peer_sum = peer_sum - own_fold["peer_sum"]
    effect = zeroifnull(
        _smoothed_effect(peer_count, peer_sum, mean, col("family_effect"))
    )
    for factor in spec.factors:
        levels = totals.read(lambda name, factor=factor: name == factor)
        joined = lookup(
            claims.select("*", _level_hash(factor)),
            levels,
            ["level"],
            spread_by="claim_id",
        )
        claims = joined.select(*claims.columns, effect.alias(f"{factor}_effect"))
    return claims


def _fit_regression(df: DataFrame, spec: ModelSpec) -> dict:
    regression = GeneralizedLinearRegression(
        family="binomial" if spec.binary else "gaussian",
        regParam=_RIDGE_PENALTY,
        tol=_CONVERGENCE_TOLERANCE,
    )
    assembler = VectorAssembler(inputCols=spec.inputs, outputCol="features")
    with cached(df.select("label", *spec.inputs)) as train_df:
        model = regression.fit(assembler.transform(train_df))
    intercept, *weights = (
        round(float(w), DECIMALS) for w in (model.intercept, *model.coefficients)
    )
    return {"intercept": intercept, "weights": dict(zip(spec.inputs, weights))}


def train(
    claims: DataFrame,
    dimensions: Mapping[str, DataFrame],
    spec: ModelSpec,
    location: str,
) -> None:
    """Fit a model to the claims with a non-null ``label`` and save it at ``location``.

    If the label is constant, the regression is skipped and the model predicts the mean.
    """
    spark = claims.sparkSession
    train_df = _with_derived_features(claims.filter(isnotnull("label")))
    num_claims, mean, has_variance = train_df.agg(
        row_count(), F.round(avg("label"), DECIMALS), F.min("label") < F.max("label")
    ).first()
    metadata = {
        "design": spec._asdict(),
        "training_claims": num_claims,
        "mean": mean or 0.0,
    }
    if has_variance:
        levels = checkpoint(_level_totals(train_df, spec.factors, dimensions))
        totals = Table(spark, f"{location}/peer_totals", partition_by="factor")
        totals.replace(_with_family_effect(levels, mean))
        metadata |= _fit_regression(
            _with_effects(train_df, spec, totals, mean, trained_on=True), spec
        )
    files.write_json(spark, f"{location}/model.json", metadata)


class PeerModel:
    """A model loaded from ``location`` that scores claims using joins and column expressions."""

    def __init__(self, spark: SparkSession, location: str):
        self._saved = files.read_json(spark, f"{location}/model.json")
        self._totals = Table(spark, f"{location}/peer_totals", partition_by="factor")
        self.design = ModelSpec(**self._saved["design"])
        self.mean: float = self._saved["mean"]
        self.training_claims: int = self._saved["training_claims"]

    def predict(self, claims: DataFrame, trained_on: bool = False) -> DataFrame:
        """Add a ``prediction`` column. Unseen levels get an effect of zero.

        Set ``trained_on`` for training claims to encode them out-of-fold and avoid target leakage.
        """
        if "weights" not in self._saved:
            return claims.withColumn("prediction", lit(self.mean))
        terms = (col(name) * weight for name, weight in self._saved["weights"].items())
        score = sum(terms, lit(self._saved["intercept"]))
        if self.design.binary:
            score = 1 / (1 + exp(-score))
        encoded = _with_effects(
            _with_derived_features(claims),
            self.design,
            self._totals,
            self.mean,
            trained_on,
        )
        return encoded.select(*claims.columns, score.alias("prediction"))
