"""Reports that promise an order return their rows in it."""

from __future__ import annotations

import pytest

from tallyframe.plans import businesses, changes, charts, shop, social, staff, web

# Query, its sort columns ("-" for descending), and whether nulls come last.
ORDERED = [
    (businesses.band_statistics, ["min_stars"], False),
    (businesses.category_review_totals, ["-review_count", "category"], False),
    (charts.category_shares, ["-count", "value"], False),
    (staff.conditional_bonus, ["staff_id"], False),
    (changes.current_salary_record, ["staff_id"], False),
    (shop.customers_with_purchases, ["first_name", "description"], True),
    (web.device_event_counts, ["-events", "event_type"], False),
    (businesses.distinct_street_names, ["-streets", "postal_code"], False),
    (businesses.five_star_states, ["-n_businesses", "state"], False),
    (social.friend_popularity, ["user_id"], False),
    (web.language_device_users, ["-total_users", "language"], False),
    (shop.month_over_month_revenue, ["year_month"], False),
    (shop.revenue_in_month, ["-revenue", "shopper_id"], False),
    (staff.salary_vs_department_mean, ["staff_id"], False),
    (staff.sentence_case_names, ["staff_id"], False),
]


def _compare(columns, nulls_last):
    def compare(a, b):
        for name in columns:
            x, y = a[name.lstrip("-")], b[name.lstrip("-")]
            if x == y:
                continue
            if x is None or y is None:
                return 1 if (x is None) == nulls_last else -1
            return -1 if (x < y) != name.startswith("-") else 1
        return 0
    return compare


@pytest.mark.parametrize("query,columns,nulls_last", ORDERED, ids=lambda v: getattr(v, "__name__", ""))
def test_rows_come_in_the_promised_order(spark, sf0001, query, columns, nulls_last):
    rows = query(spark, sf0001).collect()
    compare = _compare(columns, nulls_last)
    assert rows and all(compare(a, b) <= 0 for a, b in zip(rows, rows[1:]))
