"""Warehouse load jobs: ingest raw feeds into staging, then publish dimensions and facts."""

from tillhouse.plans.loading.calendar import extend_calendar
from tillhouse.plans.loading.dimensions import publish_products, publish_stores
from tillhouse.plans.loading.feeds import (
    stage_inventory_feed,
    stage_product_feed,
    stage_sales_feed,
    stage_store_feed,
)
from tillhouse.plans.loading.initialize import init_warehouse
from tillhouse.plans.loading.load import (
    load_and_report_turnover,
    load_delivered_feeds,
    run_warehouse_load,
)
from tillhouse.plans.loading.purge import purge_batch
from tillhouse.plans.loading.recovery import (
    republish_skipped_facts,
    resume_stopped_load,
    retry_rejected_facts,
)

__all__ = [
    "extend_calendar",
    "init_warehouse",
    "load_and_report_turnover",
    "load_delivered_feeds",
    "publish_products",
    "publish_stores",
    "purge_batch",
    "republish_skipped_facts",
    "resume_stopped_load",
    "retry_rejected_facts",
    "run_warehouse_load",
    "stage_inventory_feed",
    "stage_product_feed",
    "stage_sales_feed",
    "stage_store_feed",
]
