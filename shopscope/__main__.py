"""Command line: publish all results, or run one analysis into its own Parquet table.

    python -m shopscope publish --root DATA --output-root OUT --database DB --as-of 2024-07-01 [--resume]
    python -m shopscope run top_customers --root DATA --output-root OUT --database DB --as-of 2024-07-01
    python -m shopscope list
    python -m shopscope validate-orders --root DATA --clean OUT/clean --quarantine OUT/quarantine
    python -m shopscope import --url JDBC_URL --campaigns EXPORT --tickets EXPORT --output-root OUT \
        [--ranges 8] [--property user=... --property password=...]
    python -m shopscope catalog --path OUT --database DB
    python -m shopscope stream daily-revenue --landing IN --checkpoint CHK --output OUT [--every 60]
"""

from __future__ import annotations

import argparse
import logging
import time

from shopscope.config import AS_OF_CONF
from shopscope.plans import (churn, customers, datasets, engagement, fraud, imports, logins, models, pricing,
                             publish, quality, sketches, spending)
from shopscope.session import get_session
from shopscope.sources.tables import read_table
from shopscope.streaming import jobs as stream_jobs
from shopscope.sinks.catalog import register_table, sync_folder
from shopscope.sinks.snapshots import publish_snapshot

# Analyses runnable one at a time; each reads the tables under --root.
ANALYSES = {
    "top_customers": spending.top_customers_job,
    "churn_risk": churn.churn_risk_job,
    "order_cadence": churn.order_cadence_job,
    "order_gaps": churn.order_gaps_job,
    "churn_by_country": churn.churn_by_country_job,
    "fraud_suspects": fraud.fraud_suspects_job,
    "suspicious_logins": fraud.suspicious_logins_job,
    "high_risk_orders": fraud.high_risk_orders_job,
    "omnichannel_profile": engagement.omnichannel_profile_job,
    "campaign_performance": engagement.campaign_performance_job,
    "campaign_attribution": engagement.campaign_attribution_job,
    "engagement_counter_reconciliation": engagement.engagement_counter_reconciliation_job,
    "interaction_sessions": engagement.interaction_sessions_job,
    "support_by_category_month": engagement.support_by_category_month_job,
    "monthly_price_trends": pricing.monthly_price_trends_job,
    "quarterly_price_trends": pricing.quarterly_price_trends_job,
    "price_trends_with_history": pricing.price_trends_with_history_job,
    "price_change_alerts": pricing.price_change_alerts_job,
    "yoy_product_revenue": pricing.yoy_product_revenue_job,
    "top_products_per_month": pricing.top_products_per_month_job,
    "category_sales_rollup": pricing.category_sales_rollup_job,
    "sales_lines": datasets.sales_lines_job,
    "sales_with_history": datasets.sales_with_history_job,
    "customer_overview": customers.customer_overview_job,
    "rfm_scores": customers.rfm_scores_job,
    "cohort_retention": customers.cohort_retention_job,
    "country_monthly_revenue": customers.country_monthly_revenue_job,
    "duplicate_shopper_emails": customers.duplicate_shopper_emails_job,
    "shared_ip_addresses": logins.shared_ip_addresses_job,
    "customer_ip_first_seen": logins.customer_ip_first_seen_job,
    "login_velocity": logins.login_velocity_job,
    "login_sessions": logins.login_sessions_job,
    "shared_ip_clusters": logins.shared_ip_clusters_job,
    "approx_distinct_ips": logins.approx_distinct_ips_job,
    "approx_order_value_quantiles": sketches.approx_order_value_quantiles_job,
    "heavy_hitter_products": sketches.heavy_hitter_products_job,
    "orders_validation_quarantine": quality.orders_validation_quarantine_job,
    "document_time_audit": quality.document_time_audit_job,
    "orphan_lines_report": quality.orphan_lines_report_job,
    "unsold_products": quality.unsold_products_job,
    "archive_consistency_check": quality.archive_consistency_check_job,
    "duplicate_rows_report": quality.duplicate_rows_report_job,
    "data_quality_rules": quality.data_quality_rules_job,
    "churn_classifier": models.churn_classifier_job,
    "customer_segments": models.customer_segments_job,
    "login_anomaly_scores": models.login_anomaly_scores_job,
    "product_demand_forecast": models.product_demand_forecast_job,
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="shopscope")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("publish", "run"):
        p = sub.add_parser(name)
        if name == "run":
            p.add_argument("analysis", choices=sorted(ANALYSES))
        p.add_argument("--root", required=True, help="folder holding <table>.parquet inputs")
        p.add_argument("--output-root", required=True, help="folder for result snapshots")
        p.add_argument("--database", default=publish.DEFAULT_DATABASE, help="catalog database")
        p.add_argument("--as-of", required=True, help="as-of date, YYYY-MM-DD")
        if name == "publish":
            p.add_argument("--resume", action="store_true",
                           help="keep results a stopped run already completed")
    sub.add_parser("list")
    v = sub.add_parser("validate-orders", help="split orders into clean and quarantined tables")
    v.add_argument("--root", required=True)
    v.add_argument("--clean", required=True)
    v.add_argument("--quarantine", required=True)
    j = sub.add_parser("import", help="copy all relational tables and document exports to Parquet")
    j.add_argument("--url", required=True)
    j.add_argument("--campaigns", required=True, help="JSON lines of campaign engagement")
    j.add_argument("--tickets", required=True, help="JSON lines of support tickets")
    j.add_argument("--ranges", type=int, default=8, help="connections per table")
    j.add_argument("--output-root", required=True, help="each import gets a folder of its own here")
    j.add_argument("--property", action="append", default=[],
                   help="connection property key=value (user, password, driver, ...)")
    c = sub.add_parser("catalog", help="register the tables found below a folder and follow their changes")
    c.add_argument("--path", required=True)
    c.add_argument("--database", default=publish.DEFAULT_DATABASE)
    st = sub.add_parser("stream", help="bring a streaming job up to date (or keep it running)")
    st.add_argument("job", choices=["daily-revenue", "login-alerts", "login-dedup",
                                    "engagement-counts", "fraud"])
    st.add_argument("--landing", help="folder where new Parquet files of the input arrive")
    st.add_argument("--order-landing", help="orders landing folder (fraud only; --landing holds logins)")
    st.add_argument("--checkpoint", required=True, help="progress and state; keep it between runs")
    st.add_argument("--output", required=True)
    st.add_argument("--every", type=int, default=0,
                    help="seconds between catch-up runs; 0 runs once")
    st.add_argument("--late-within", default=None, help="login-dedup: bounded lateness, e.g. '10 days'")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    if args.command == "list":
        print("\n".join(sorted(ANALYSES)))
        return
    spark = get_session(f"shopscope-{args.command}")
    try:
        _dispatch(spark, args)
    finally:
        spark.stop()


def _dispatch(spark, args) -> None:
    if args.command == "validate-orders":
        counts = quality.write_validation(read_table(spark, args.root, "purchases"),
                                          read_table(spark, args.root, "shoppers"),
                                          args.clean, args.quarantine)
        for row in counts.orderBy("rule").collect():
            print(f"{row.rule}\t{row.orders}")
        return
    if args.command == "import":
        props = dict(p.split("=", 1) for p in args.property)
        exports = {"campaign_engagement": args.campaigns, "support_tickets": args.tickets}
        root = imports.import_sources(spark, args.url, exports, args.output_root, args.ranges, props)
        for row in imports.import_report(spark, root).collect():
            print(f"{row.table_name}\t{row.row_count}")
        print(f"root\t{root}")
        return
    if args.command == "catalog":
        for table, action in sync_folder(spark, args.database, args.path).items():
            print(f"{table}\t{action}")
        return
    if args.command == "stream":
        run_stream(spark, args)
        return
    spark.conf.set(AS_OF_CONF, args.as_of)
    if args.command == "publish":
        for table, rows, wrote in publish.publish_all(spark, args.root, args.output_root,
                                                      args.database, args.as_of, resume=args.resume):
            print(f"{table}\t{rows}\t{'written' if wrote else 'kept'}")
        return
    key = publish.run_key(spark, args.root, args.as_of) + "-" + args.analysis
    df = ANALYSES[args.analysis](spark, args.root)
    location, rows = publish_snapshot(spark, df, args.output_root, args.analysis, key)
    register_table(spark, args.database, args.analysis, location)
    print(f"{args.analysis}\t{rows}\t{location}")


def run_stream(spark, args) -> None:
    """One catch-up run of a streaming job, repeated every ``--every`` seconds when given."""
    runners = {
        "daily-revenue": lambda: stream_jobs.run_daily_revenue(spark, args.landing, args.checkpoint,
                                                               args.output),
        "login-alerts": lambda: stream_jobs.run_login_alerts(spark, args.landing, args.checkpoint,
                                                             args.output),
        "login-dedup": lambda: stream_jobs.run_login_dedup(spark, args.landing, args.checkpoint,
                                                           args.output, late_within=args.late_within),
        "engagement-counts": lambda: stream_jobs.run_engagement_counts(spark, args.landing,
                                                                       args.checkpoint, args.output),
        "fraud": lambda: stream_jobs.run_fraud_suspects(spark, args.landing, args.order_landing,
                                                        args.checkpoint, args.output),
    }
    while True:
        rows = runners[args.job]().count()
        print(f"{args.job}\t{rows} rows in the current result", flush=True)
        if args.every <= 0:
            return
        time.sleep(args.every)


if __name__ == "__main__":
    main()
