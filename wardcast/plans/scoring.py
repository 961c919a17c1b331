"""Persist a length-of-stay model and use it to score ongoing stays."""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from wardcast.config import FeatureRules
from wardcast.functions.literals import array_literal, literal_table
from wardcast.models.linear import LinearModel, LinearScore, Ridge
from wardcast.models.training import ConstantModel, Task, TrainingData, predict
from wardcast.operators.aggregates import concept_statistics
from wardcast.operators.cohort import demographics
from wardcast.operators.events import window_events
from wardcast.operators.features import stay_records, value_counts
from wardcast.operators.joins import union_labelled
from wardcast.operators.layout import (
    FEATURE_FIELDS,
    MAX_FEATURES,
    Feature,
    FeatureLayout,
)
from wardcast.operators.preprocess import FeatureScale, Scaling
from wardcast.plans.study import Study
from wardcast.runtime import collect_bounded
from wardcast.sources.catalog import Catalog
from wardcast.sources.concepts import EVENT_SOURCES
from wardcast.sources.store import VersionedTable

_STORED_COLUMNS = (
    f"position int, {FEATURE_FIELDS}, median double, mean double, deviation double, coefficient double, "
    "intercept double, n_train bigint, window_hours int, age_cap double"
)


@dataclass(frozen=True)
class Scorer:
    """A ridge model with the observation window, feature layout and scaling needed to score new stays.

    If the training set is empty, there is no model and scoring returns no rows.
    """

    layout: FeatureLayout = FeatureLayout(())
    model: LinearModel | None = None
    window_hours: int = 24
    age_cap: float = FeatureRules.age_cap

    @classmethod
    def fit(cls, study: Study, learner: Ridge = Ridge()) -> Scorer:
        """Fit on the full feature matrix; the production model uses no holdout set."""
        if not study.matrix.layout.features:
            return cls()
        model = learner.fit(TrainingData(study.matrix.rows), study.positions(), None)
        return cls(
            study.matrix.layout,
            model,
            study.config.window_hours,
            study.config.features.age_cap,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scorer as a table with one row per feature, atomically replacing any previous version."""
        rows = []
        if self.model:
            scaling, (intercept, coefficients) = (
                self.model.scaling,
                self.model.scores[0],
            )
            weights = dict(zip(self.model.positions, coefficients))
            metadata = (intercept, scaling.n_rows, self.window_hours, self.age_cap)
            rows = [
                (
                    position,
                    *astuple(feature),
                    *astuple(scaling.scales[position]),
                    weights.get(position, 0.0),
                    *metadata,
                )
                for position, feature in enumerate(self.layout.features)
                if position in scaling.scales
            ]
        VersionedTable(spark, path).replace(literal_table(spark, rows, _STORED_COLUMNS))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorer:
        """Load a saved scorer."""
        rows = sorted(
            collect_bounded(
                VersionedTable(spark, path).read(), MAX_FEATURES, "features"
            )
        )
        if not rows:
            return cls()
        layout = FeatureLayout(
            tuple(
                Feature(r.feature, r.category, r.origin, r.item, r.measure)
                for r in rows
            )
        )
        scales = dict(
            enumerate(FeatureScale(row.median, row.mean, row.deviation) for row in rows)
        )
        score = LinearScore(rows[0].intercept, tuple(row.coefficient for row in rows))
        model = LinearModel(
            Scaling(rows[0].n_train, scales), layout.positions(), (score,)
        )
        return cls(layout, model, rows[0].window_hours, rows[0].age_cap)

    def score_aggregates(
        self, aggregates: DataFrame, stay_demographics: DataFrame
    ) -> DataFrame:
        """Score stays that have demographics and at least one vital sign, from aggregates labelled by ``source``."""
        return self._predict(self._features(aggregates, stay_demographics))

    def score_stays(self, catalog: Catalog, stays: DataFrame) -> DataFrame:
        """Score ``icustays`` rows using the events in their observation window."""
        return self._predict(self.features_of(catalog, stays))

    def features_of(self, catalog: Catalog, stays: DataFrame) -> DataFrame:
        """Build the model's ``features`` for the ``icustays`` rows that can be scored."""
        aggregates = {
            source.name: concept_statistics(
                window_events(
                    catalog[source.events_table],
                    stays,
                    source,
                    catalog.concepts(source),
                    self.window_hours,
                )
            )
            for source in EVENT_SOURCES
        }
        stay_demographics = demographics(
            stays, catalog["admissions"], catalog["patients"]
        )
        return self._features(union_labelled("source", aggregates), stay_demographics)

    def explain(self, stays: DataFrame) -> DataFrame:
        """Return one row per stay and ``feature``, with its unimputed ``value``, ``contribution`` in days and ``rank``.

        ``stays`` must contain the model's ``features``; other columns are passed through. Contributions are Shapley
        values assuming independent features, so ``base_days`` (the mean training length of stay) plus a stay's
        contributions equals its ``predicted_days``. Features are ranked by absolute contribution, then by name.
        No shuffle is required.
        """
        terms = (
            self.model.terms(self.layout.positions())
            if self.model
            else array_literal([], "double")
        )
        intercept = lit(self.model.scores[0].intercept if self.model else None).cast(
            "double"
        )
        names = array_literal(self.layout.names, "string")
        attributions = arrays_zip(
            names.alias("feature"),
            col("features").alias("value"),
            terms.alias("contribution"),
        )
        ranked = sort_array(
            transform(
                attributions, lambda x: struct(-F.abs(x.contribution), x.alias("part"))
            )
        )
        passthrough_columns = [name for name in stays.columns if name != "features"]
        # Predict before exploding so that each prediction is computed only once.
        exploded = self._predict(stays.withColumn("ranked", ranked)).select(
            "*", posexplode("ranked")
        )
        rank = (col("pos") + 1).alias("rank")
        return exploded.select(
            *passthrough_columns,
            "col.part.*",
            rank,
            intercept.alias("base_days"),
            "predicted_days",
        )

    def _features(
        self, aggregates: DataFrame, stay_demographics: DataFrame
    ) -> DataFrame:
        records = stay_records(
            aggregates, stay_demographics, FeatureRules(age_cap=self.age_cap)
        )
        scorable = records.filter(col("complete") & lit(self.model is not None))
        return scorable.select(
            "icustay_id",
            "subject_id",
            *value_counts(),
            self.layout.values().alias("features"),
        )

    def _predict(self, stays: DataFrame) -> DataFrame:
        return predict(stays, [self.model or ConstantModel()], Task.REGRESSION).drop(
            "model_no"
        )
