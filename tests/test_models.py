"""Models on small hand-built inputs: exact account linking, planted clusters, planted
repurchase signal, and a forecast of an exactly exponential series."""

import math
from datetime import date, timedelta
from decimal import Decimal

from marketstar.plans import models
from marketstar.sources.schemas import BUYER_ROWS

# Line schema the models read: the enriched fact lines.
LINES = ("customer_unique_id string, full_date date, total_amount decimal(11,2), "
         "freight_value decimal(10,2), category_english string, buyer_state string, "
         "year int, month int")


def _line(person, day, amount, category="a", state="SP", freight="1.00"):
    return (person, day, Decimal(amount), Decimal(freight), category, state, day.year, day.month)


# Account linking ----------------------------------------------------------------------------

def test_accounts_link_by_contact(spark):
    # Made-up contacts: c1 and c2 share an e-mail, c2 and c3 a phone in one zip, c4 only a placeholder phone.
    buyers = [("c1", "pa", "1", "x", "SP"), ("c2", "pb", "2", "x", "SP"), ("c3", "pc", "2", "x", "SP"),
              ("c4", "pd", "3", "x", "SP"), ("c5", "pe", None, "x", "SP")]
    contacts = spark.createDataFrame([("c1", "e1", "p0"), ("c2", "e1", "p1"), ("c3", None, "p1"), ("c4", None, "p0")],
                                     "customer_id string, email_hash string, phone_hash string")
    rows = spark.createDataFrame(buyers, BUYER_ROWS)
    got = {r.customer_id: r.resolved_person_id for r in models.customer_identity_resolution(rows, contacts).collect()}
    assert got == {"c1": "pa", "c2": "pa", "c3": "pa", "c4": "pd", "c5": "pe"}
    assert models.linking_quality(rows, contacts).first().linked_pairs == 3


# RFM clusters --------------------------------------------------------------------------------

def test_kmeans_separates_planted_groups(spark):
    rows = []
    for i in range(40):
        for d in range(8):
            rows.append(_line(f"loyal{i:02d}", date(2018, 8, 1) + timedelta(days=d * 3), "500.00"))
        rows.append(_line(f"lapsed{i:02d}", date(2016, 10, 1) + timedelta(days=i), "20.00"))
    out = models.rfm_kmeans_clusters(spark.createDataFrame(rows, LINES), k=2).collect()
    clusters = {}
    for r in out:
        clusters.setdefault(r.customer_unique_id.rstrip("0123456789"), set()).add(r.cluster)
    assert len(out) == 80
    assert len(clusters["loyal"]) == 1 and len(clusters["lapsed"]) == 1
    assert clusters["loyal"] != clusters["lapsed"]


# Repeat-purchase propensity --------------------------------------------------------------------

def test_propensity_learns_planted_signal(spark):
    rows = []
    start = date(2017, 1, 1)
    for i in range(120):
        first = start + timedelta(days=i * 3)
        # Made-up behaviour: first buys in category "toys" come back in 30 days, "tools" never.
        if i % 2 == 0:
            rows += [_line(f"t{i}", first, "50.00", "toys"), _line(f"t{i}", first + timedelta(days=30), "40.00", "toys")]
        else:
            rows.append(_line(f"u{i}", first, "50.00", "tools"))
    for i in range(20):
        day = date(2018, 6, 1) + timedelta(days=i)
        rows.append(_line(f"new_toys{i}", day, "50.00", "toys"))
        rows.append(_line(f"new_tools{i}", day, "50.00", "tools"))
    scored = models.repeat_purchase_propensity(spark.createDataFrame(rows, LINES), horizon_days=90).collect()
    by_cat = {}
    for r in scored:
        assert 0.0 <= r.propensity <= 1.0
        by_cat.setdefault(r.first_category, []).append(r.propensity)
    assert min(by_cat["toys"]) > max(by_cat["tools"])


# GMV forecast ----------------------------------------------------------------------------------

def test_forecast_continues_exact_exponential_trend(spark):
    rows = []
    for t in range(24):
        day = date(2016 + t // 12, t % 12 + 1, 15)
        rows.append(_line("p", day, f"{100 * 1.1 ** t:.2f}"))
    out = models.monthly_gmv_forecast(spark.createDataFrame(rows, LINES), horizon=6).collect()
    future = [r for r in out if r.kind == "forecast"]
    assert [(r.year, r.month) for r in future] == [(2018, m) for m in range(1, 7)]
    for i, r in enumerate(future):
        want = 100 * 1.1 ** (24 + i)
        assert math.isclose(float(r.forecast_gmv), want, rel_tol=1e-3)
    assert len([r for r in out if r.kind == "history"]) == 24


def test_forecast_of_steady_growth_beats_the_last_month(spark):
    # Made-up months that rise by 100 each, with one peak.
    value = [1000 + 100 * t + (900 if t == 14 else 0) for t in range(30)]
    rows = [_line("p", date(2016 + t // 12, t % 12 + 1, 15), f"{v}.00") for t, v in enumerate(value[:24])]
    out = models.monthly_gmv_forecast(spark.createDataFrame(rows, LINES), horizon=6).collect()
    found = [float(r.forecast_gmv) for r in out if r.kind == "forecast"]
    assert sum(abs(f - v) for f, v in zip(found, value[24:])) < 0.7 * sum(abs(value[23] - v) for v in value[24:])


def test_forecast_without_lines_is_empty(spark):
    assert models.monthly_gmv_forecast(spark.createDataFrame([], LINES)).collect() == []
