"""customer_churn_by_cohort on hand-built rows: month-end cut-off, later orders, odd rows."""

from __future__ import annotations

from datetime import date

from atelier.plans.buyers import customer_churn_by_cohort


def test_month_end_cut_off_and_odd_rows(spark):
    customers = spark.createDataFrame(
        [
            (1, "A", date(2024, 1, 5)),
            (1, "A", date(2024, 1, 5)),  # exact repeat
            (2, "B", date(2024, 1, 20)),
            (3, "C", date(2024, 2, 1)),
            (4, "D", None),  # no signup: in no cohort
            (5, "E", date(2024, 2, 9)),  # never bought
            (6, "F", date(2024, 2, 10)),
        ],
        "customer_id bigint, country string, signup_date date",
    )
    purchases = spark.createDataFrame(
        [
            (10, 1, date(2025, 2, 28), "web", "NA"),  # on the cut-off day: active
            (11, 2, date(2025, 2, 27), "web", "NA"),  # one day before: churned
            (12, 3, date(2024, 12, 1), "app", "NA"),
            (13, 3, date(2025, 6, 1), "app", "NA"),  # after as_of: ignored, so churned
            (14, 4, date(2025, 5, 1), "web", "NA"),
            (15, None, date(2025, 5, 1), "web", "NA"),
            (16, 6, None, "web", "NA"),  # undated only: not a buyer
        ],
        "sale_id bigint, customer_id bigint, sale_date date, channel string, campaign string",
    )
    rows = customer_churn_by_cohort(customers, purchases, as_of="2025-05-31").collect()
    got = {r["cohort_month"]: (r["buyers"], r["churned"], r["churn_rate"]) for r in rows}
    assert got == {date(2024, 1, 1): (2, 1, 0.5), date(2024, 2, 1): (1, 1, 1.0)}
