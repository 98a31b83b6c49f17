"""Tests for model accuracy on held-out data, data leakage and edge cases."""

from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows, query, read_tables, rows_of, write_tables
from tests.toy_shop import MINIMAL_SHOP
from tillhouse.plans import models
from tillhouse.session import run_concurrently

DATED_SALES_SQL = (
    "fact_sales JOIN (FROM dim_calendar WHERE date IS NOT NULL) USING (date_key)"
)


@pytest.fixture(params=["chain", "odd"])
def location(request) -> str:
    return request.getfixturevalue(request.param)


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def copy_with_modified_table(location: str, output_dir, table: str, get_updates) -> str:
    """Copy all tables, updating each row of ``table`` with the values returned by ``get_updates``."""
    tables = read_tables(location)
    return write_tables(
        output_dir,
        **tables | {table: [row | get_updates(row) for row in tables[table]]},
    )


def run_on_locations(spark, model, *locations: str) -> list:
    return run_concurrently(
        spark, *(partial(model, spark, location) for location in locations)
    )


class TestForecast:
    def test_covers_all_series_and_beats_naive_baseline(self, spark, location, chain):
        weekly_sales = query(
            location,
            f"""SELECT store_id, category, date_trunc('week', date)::DATE, sum(units_sold)
                FROM {DATED_SALES_SQL} JOIN dim_product p ON p.id = product_id GROUP BY ALL""",
        )
        units = {row[:3]: row[3] for row in weekly_sales}
        cutoff, *test_weeks = [
            max(row[2] for row in weekly_sales) - timedelta(weeks=lag)
            for lag in range(8, -1, -1)
        ]
        expected_keys = {
            (*row[:2], week)
            for row in weekly_sales
            if row[2] <= cutoff
            for week in test_weeks
        }
        rows = models.forecast_store_demand(spark, location).collect()
        assert_same_rows(
            [row[:4] for row in rows],
            [(*key, units.get(key, 0)) for key in expected_keys],
        )

        actual, forecast, naive = np.array(
            [(*row[3:], units.get((*row[:2], cutoff), 0)) for row in rows]
        ).T
        assert np.isfinite(forecast).all() and (forecast >= 0).all()
        if location == chain:
            assert np.linalg.norm(forecast - actual) <= 0.9 * np.linalg.norm(
                naive - actual
            )

    def test_no_leakage_from_test_weeks(self, spark, odd, tmp_path):
        def perturb_last_week(row: dict) -> dict:
            return {"units_sold": 9} if row["date_key"] in (3, 4, 5) else {}

        modified = copy_with_modified_table(
            odd, tmp_path, "fact_sales", perturb_last_week
        )
        baseline, perturbed = map(
            rows_of,
            run_on_locations(spark, models.forecast_store_demand, odd, modified),
        )
        assert [row[3] for row in baseline] != [row[3] for row in perturbed]
        assert [row[4] for row in baseline] == pytest.approx(
            [row[4] for row in perturbed]
        )


class TestCatalogue:
    def test_category_accuracy_meets_threshold(self, spark, chain):
        test_df = to_pandas(models.predict_product_category(spark, chain)).query(
            "split == 'test'"
        )
        assert (test_df.category == test_df.predicted_category).mean() >= 0.8

    def test_median_relative_cost_error_is_within_tolerance(self, spark, chain):
        test_df = to_pandas(models.estimate_missing_costs(spark, chain)).query(
            "split == 'test'"
        )
        assert (
            test_df.estimated_cost / test_df.cost.astype(float) - 1
        ).abs().median() <= 0.1

    def test_predicts_category_for_all_products_without_label_leakage(
        self, spark, odd, tmp_path
    ):
        modified = copy_with_modified_table(
            odd,
            tmp_path,
            "dim_product",
            lambda row: {} if row["id"] % 5 else {"category": "Unseen"},
        )
        baseline, perturbed = run_on_locations(
            spark, models.predict_product_category, odd, modified
        )
        products = to_pandas(baseline)
        assert len(products) == query(odd, "SELECT count(*) FROM dim_product")[0][0]
        assert set(products.predicted_category) <= set(
            products.query("split == 'train'").category
        )
        assert set(products.query("split == 'unlabelled'").category) == {
            None,
            "",
            "n/a",
        }
        assert rows_of(baseline, "product_id", "predicted_category") == rows_of(
            perturbed, "product_id", "predicted_category"
        )

    def test_estimates_cost_for_all_priced_products_without_label_leakage(
        self, spark, odd, tmp_path
    ):
        modified = copy_with_modified_table(
            odd,
            tmp_path,
            "dim_product",
            lambda row: {} if row["id"] % 5 else {"cost": 777},
        )
        results = run_on_locations(spark, models.estimate_missing_costs, odd, modified)
        baseline, perturbed = (
            rows_of(result, "product_id", "estimated_cost") for result in results
        )
        assert (
            len(baseline)
            == query(odd, "SELECT count(*) FROM dim_product WHERE price > 0")[0][0]
        )
        assert all(cost > 0 for _, cost in baseline)
        assert baseline == perturbed

    @pytest.mark.parametrize(
        "category, cost, expected",
        [("Games", 1, ("Games", 1)), ("n/a", 0, (None, None))],
    )
    def test_handles_single_row_or_empty_training_set(
        self, spark, tables, category, cost, expected
    ):
        location = tables(
            dim_product=[("1", None, category, cost, 1), ("2", "Kite", None, 0, 1)]
        )
        assert (
            rows_of(
                models.predict_product_category(spark, location), "predicted_category"
            )
            == [expected[:1]] * 2
        )
        assert (
            rows_of(models.estimate_missing_costs(spark, location), "estimated_cost")
            == [expected[1:]] * 2
        )


class TestStockoutRisk:
    LATEST = """
        SELECT store_id, product_id, count(*) - 1, arg_max(in_stock, [row_batch_id, id]) <= 0,
               arg_max(id, [row_batch_id, id])
        FROM fact_inventory GROUP BY ALL
    """

    def test_meets_auc_and_calibration_thresholds(self, spark, chain):
        predictions = to_pandas(models.stockout_risk(spark, chain))
        num_stockouts = predictions.was_out.sum()
        auc = (
            predictions.risk.rank()[predictions.was_out].mean()
            - (num_stockouts + 1) / 2
        ) / (len(predictions) - num_stockouts)
        assert auc >= 0.7
        assert predictions.risk.mean() == pytest.approx(
            predictions.was_out.mean(), abs=0.05
        )

    def test_no_leakage_from_latest_stock_counts(self, spark, odd, tmp_path):
        latest_counts = query(odd, self.LATEST)
        held_out_ids = {row[4] for row in latest_counts}
        modified = copy_with_modified_table(
            odd,
            tmp_path,
            "fact_inventory",
            lambda row: {"in_stock": 0} if row["id"] in held_out_ids else {},
        )
        baseline, perturbed = map(
            rows_of, run_on_locations(spark, models.stockout_risk, odd, modified)
        )
        assert [row[:4] for row in baseline] == sorted(
            row[:4] for row in latest_counts if row[2] > 0
        )
        assert all(0 <= row[4] <= 1 for row in baseline)
        assert [row[4] for row in baseline] == pytest.approx(
            [row[4] for row in perturbed]
        )

    def test_estimates_risk_from_two_stock_counts(self, spark, tables):
        (prediction,) = models.stockout_risk(
            spark, tables(fact_inventory=[("a", 1, 1, 5), ("b", 1, 1, 0)])
        ).collect()
        assert prediction.was_out and 0 < prediction.risk < 0.5


class TestSegments:
    def test_assigns_each_store_to_nearest_centroid(self, spark, location, chain):
        statement = """SELECT store_id, coalesce(category, '?') FROM fact_sales JOIN dim_product p ON p.id = product_id
                       WHERE units_sold > 0"""
        line_counts = pd.crosstab(*map(pd.Series, zip(*query(location, statement))))
        profiles = line_counts.div(line_counts.sum(axis=1), axis=0)
        stores = (
            to_pandas(models.store_segments(spark, location))
            .set_index("store_id")
            .loc[line_counts.index]
        )
        centroids = profiles.groupby(stores.segment).mean()
        distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)

        assert list(stores.lines) == list(line_counts.sum(axis=1))
        assert [
            min(members) for members in stores.groupby("segment").groups.values()
        ] == list(centroids.index)
        assert len(centroids) == 4
        assert list(stores.distance) == pytest.approx(
            list(distances.min(axis=1)), abs=1e-9
        )
        if location == chain:
            assert (stores.distance**2).sum() <= 0.4 * (
                (profiles - profiles.mean()) ** 2
            ).values.sum()

    def test_is_deterministic(self, spark, odd):
        assert_same_rows(
            *map(rows_of, run_on_locations(spark, models.store_segments, odd, odd))
        )

    @pytest.mark.parametrize("kinds", [1, 2, 4])
    def test_segment_count_does_not_exceed_distinct_profiles(
        self, spark, tables, kinds
    ):
        location = tables(
            dim_product=[
                (str(i), "Kite", category, 1, 1)
                for i, category in enumerate([None, "", "a", "b"])
            ],
            fact_sales=[
                (None, 1, "a", store, 1 + store % kinds, 1) for store in range(12)
            ],
        )
        assert rows_of(models.store_segments(spark, location)) == [
            (store, 1, store % kinds, 0) for store in range(12)
        ]


class TestRecommendations:
    AGED_SALES = f"SELECT store_id, product_id, max(date) OVER () - date < 91 FROM {DATED_SALES_SQL} WHERE units_sold > 0"

    def test_recommends_unsold_products_and_beats_random_baseline(
        self, spark, location, chain
    ):
        sales = query(location, self.AGED_SALES)
        train_pairs, test_pairs = (
            {row[:2] for row in sales if row[2] == held_out}
            for held_out in (False, True)
        )
        stores, products = map(set, zip(*train_pairs))
        candidates = {
            (store, product) for store in stores for product in products
        } - train_pairs
        rows = models.recommend_store_products(spark, location).collect()

        for store in stores:
            store_rows = sorted(
                (row for row in rows if row.store_id == store),
                key=lambda row: (-row.score, row.product_id),
            )
            num_candidates = sum((store, product) in candidates for product in products)
            assert [row.position for row in store_rows] == list(
                range(1, min(num_candidates, 10) + 1)
            )
        assert all((row.store_id, row.product_id) in candidates for row in rows)
        assert all(
            row.sold_later == ((row.store_id, row.product_id) in test_pairs)
            for row in rows
        )
        if location == chain:
            assert np.mean([row.sold_later for row in rows]) >= 2 * len(
                candidates & test_pairs
            ) / len(candidates)

    def test_top_k_matches_exhaustive_scoring(self, spark, odd, monkeypatch):
        monkeypatch.setattr("tillhouse.plans.models.recommendations._RANKS_PER_PAGE", 4)
        jobs = [
            partial(models.recommend_store_products, spark, odd, top=top)
            for top in (10, 1000)
        ]
        top_k_df, exhaustive_df = run_concurrently(spark, *jobs)
        assert exhaustive_df.count() > 3 * top_k_df.count()
        assert rows_of(top_k_df) == rows_of(exhaustive_df.where("position <= 10"))

    def test_recommends_remaining_products_when_store_sells_almost_all(
        self, spark, tables
    ):
        assortments = {1: range(600), 2: range(600), 3: range(603)}
        sales = [
            (None, 20230101, "a", store, product, 1)
            for store in assortments
            for product in assortments[store]
        ]
        location = tables(
            **MINIMAL_SHOP, fact_sales=[*sales, (None, 20230403, "a", 1, 602, 1)]
        )
        actual = rows_of(models.recommend_store_products(spark, location).drop("score"))
        assert actual == [
            (store, n + 1, 600 + n, (store, n) == (1, 2))
            for store in (1, 2)
            for n in range(3)
        ]
