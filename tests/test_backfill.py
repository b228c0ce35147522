"""The overviews of past days, against overviews built from what had arrived by then."""

from pyspark.sql import functions as F

from agentfold.operators.backfill import daily_overviews
from agentfold.plans.layers import Layers
from tests.helpers import sorted_rows


def test_any_day_equals_an_overview_built_then(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    lay = Layers(spark, root)
    found = lay.stored("agent_360", daily_overviews(lay.card_sequence, lay.assessments, lay.events, "2025-01-01", "2025-12-31"))
    for end in ("2025-06-11 00:00:00", "2026-01-01 00:00:00"):
        before = lambda rows, time: rows.filter(F.col(time) < F.lit(end).cast("timestamp"))
        then = Layers(spark, root, before(lay.card_files, "landed_at"), before(lay.events_feed, "received_at"),
                      before(lay.assessment_feed, "received_at"))
        want = sorted_rows(then.agent_360(end))
        assert want and sorted_rows(found.filter(F.col("snapshot_ts") == F.lit(end).cast("timestamp"))) == want
