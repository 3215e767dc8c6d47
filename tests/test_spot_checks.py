"""Validate transaction anomaly scores against trading venue records that are held out from scoring."""

import pandas as pd

from ledgerloom.plans.models import score_unusual_transactions


def test_tenfold_amount_errors_score_higher_than_confirmed_amounts(spark, data_root):
    data_dir = data_root / "sf0.1"
    scores_pdf = (
        score_unusual_transactions(spark, str(data_dir))
        .select("tx_id", "score")
        .toArrow()
        .to_pandas()
    )
    amounts_pdf = pd.read_parquet(
        data_dir / "ledger.parquet", columns=["tx_id", "amount"]
    )
    spot_checks_pdf = pd.read_parquet(
        data_dir / "spot_checks.parquet", columns=["tx_id", "venue_amount"]
    ).drop_duplicates()
    joined_pdf = spot_checks_pdf.merge(amounts_pdf).merge(scores_pdf)

    amount_ratio = joined_pdf["venue_amount"].astype(float) / joined_pdf[
        "amount"
    ].astype(float)
    mistyped_scores = joined_pdf["score"][
        (amount_ratio > 9) | amount_ratio.between(0, 1 / 9, inclusive="neither")
    ].to_numpy()
    confirmed_scores = joined_pdf["score"][amount_ratio == 1].to_numpy()
    assert len(mistyped_scores) >= 20
    assert (mistyped_scores[:, None] > confirmed_scores).mean() >= 0.75
