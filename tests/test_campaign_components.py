"""Principal components of the campaign contacts."""

from __future__ import annotations

from tabwise.operators import scaling
from tabwise.plans.campaign import campaign_pca_variance


def test_contacts_are_parsed_once_for_all_passes(spark, tmp_path, monkeypatch):
    """The contacts are made up for the test."""
    lines = [(f"{30 + i};admin.;married;basic.4y;no;yes;no;cellular;may;mon;{100 + i * i};1;999;0;nonexistent;1.1;93.9;-36.4;4.8;5191;no", "a.csv")
             for i in range(20)]
    spark.createDataFrame(lines, "line string, source_file string").write.parquet(str(tmp_path / "bank_contacts.parquet"))
    fitted, fit = [], scaling.fit_standardizer

    def watched(df, columns):
        fitted.append((df, df.is_cached))
        return fit(df, columns)

    monkeypatch.setattr(scaling, "fit_standardizer", watched)
    found = campaign_pca_variance(spark, str(tmp_path)).orderBy("component").collect()
    assert [kept for _, kept in fitted] == [True]
    assert not fitted[0][0].is_cached
    assert len(found) == 15
    assert found[0]["variance_ratio"] > 0.9
