from decimal import Decimal as D

from pyspark.sql import functions as F

from agentfold.operators import risk as R
from agentfold.operators.risk_model import NUMERIC, risk_class_model

BANDS = [(D("0.00"), "Low"), (D("4.00"), "Medium"), (D("7.00"), "High")]


def test_bands_and_blend(spark):
    df = spark.createDataFrame([(D("3.99"), D("4.00")), (D("3.99"), None), (None, None), (D("9.99"), D("0.00"))],
                               "a decimal(10,2), r decimal(10,2)")
    b = R.blend({"aivss_score": F.col("a"), "regulatory_risk_score": F.col("r")},
                {"aivss_score": D("1.00"), "regulatory_risk_score": D("1.00")})
    got = [(r[0], r[1]) for r in df.select(b, R.band_of(b, BANDS)).collect()]
    assert got == [(D("4.00"), "Medium"), (D("3.99"), "Low"), (None, None), (D("5.00"), "Medium")]


def test_risk_model_learns_a_clear_rule(spark):
    # Made-up agents whose class follows their autonomy level; the model must recover it on held-out agents.
    levels = {"autonomous": "High", "supervised": "Medium", "assistive": "Low"}
    rows = []
    for i in range(400):
        level = list(levels)[i % 3]
        rows.append((f"x{i:04d}", levels[level], level, "none", "m", "p", "true", *([float(i % 5)] * 5), 0.0, 1.0, 0.5))
    rows.append(("x9999", None, "autonomous", "none", "m", "p", "true", *([1.0] * 5), 0.0, 0.0, 0.0))
    cols = ("agent_id string, latest_risk_class string, autonomy_level string, memory_type string, "
            "reasoning_model string, primary_ai_model_provider string, oversight string, "
            + ", ".join(f"{c} double" for c in NUMERIC))
    out = risk_class_model(spark.createDataFrame(rows, cols))
    hold = out.filter("split = 'holdout'")
    acc = hold.filter(F.col("predicted_class") == F.col("latest_risk_class")).count() / hold.count()
    assert hold.count() > 30 and acc > 0.95
    assert out.filter("split = 'unassessed'").first().predicted_class == "High"
