"""Early warning scores based on how far a patient's current vital signs deviate from normal."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from carestrata.functions.times import MICROS_PER_HOUR, micros_between
from carestrata.operators.timelines import Timeline, running_max
from carestrata.operators.versions import latest_value
from carestrata.silver.readings import VITAL_CODES, is_vital
from carestrata.sources.workspace import materialise

# National Early Warning Score 2 bands (Royal College of Physicians, 2017) for four of its vital
# signs, as (inclusive upper bound in standard units, points).
_NO_UPPER_BOUND = float("inf")
SCORE_BANDS = {
    "pulse": ((40, 3), (50, 1), (90, 0), (110, 1), (130, 2), (_NO_UPPER_BOUND, 3)),
    "systolic": ((90, 3), (100, 2), (110, 1), (219, 0), (_NO_UPPER_BOUND, 3)),
    "temperature": ((35, 3), (36, 1), (38, 0), (39, 1), (_NO_UPPER_BOUND, 2)),
    "oxygen": ((91, 3), (93, 2), (95, 1), (_NO_UPPER_BOUND, 0)),
}


def _score_vital_sign(sign: str) -> Column:
    band_scores = (
        when(col(sign) <= upper_bound, points)
        for upper_bound, points in SCORE_BANDS[sign]
    )
    return coalesce(*band_scores, lit(0))


def compute_warning_scores(readings: DataFrame, valid_hours: int = 24) -> DataFrame:
    """Return each patient's vital signs and score at every time one of the signs was measured.

    Signs are rarely all measured together, so each is forward-filled for up to ``valid_hours``.
    A missing or expired sign is null and adds no points, so the score is only a lower bound when
    ``signs_scored`` is less than four.
    """
    reading_ts = col("effective_datetime")
    vital_readings = readings.where(
        col("loinc_code").isin([VITAL_CODES[s] for s in SCORE_BANDS])
    )
    vital_aggs = (
        latest_value("standard_value", ["observation_id"], among=is_vital(sign)).alias(
            sign
        )
        for sign in SCORE_BANDS
    )
    group_keys = ["patient_id", "effective_datetime"]
    vital_sets = materialise(
        vital_readings.groupBy(*group_keys).agg(*vital_aggs), "vital-sets"
    )

    def attach_timestamp(sign: str) -> Column:
        value = col(sign)
        return when(
            value.isNotNull(), struct(reading_ts.alias("at"), value.alias("value"))
        )

    def forward_fill(sign: str) -> Column:
        previous = col(f"last_{sign}")
        is_valid = (
            micros_between(previous["at"], reading_ts) <= valid_hours * MICROS_PER_HOUR
        )
        return coalesce(sign, when(is_valid, previous["value"])).alias(sign)

    timeline = Timeline.of(
        vital_sets, ["patient_id"], ["effective_datetime"], identity=group_keys
    )
    with_previous = timeline.before(
        **{f"last_{sign}": running_max(attach_timestamp(sign)) for sign in SCORE_BANDS}
    )
    filled_vitals = with_previous.rows.select(
        *group_keys, *map(forward_fill, SCORE_BANDS)
    )
    signs_scored = sum(col(sign).isNotNull().cast("int") for sign in SCORE_BANDS)
    return filled_vitals.withColumns(
        {
            "score": sum(map(_score_vital_sign, SCORE_BANDS)),
            "signs_scored": signs_scored,
        }
    )
