"""Each job with fixed results and the reference SQL stating them."""

from distrilake.plans import (
    governance,
    governance_sql,
    ingest,
    ingest_sql,
    kpis,
    kpis_sql,
    medallion,
    medallion_sql,
    planning,
    planning_sql,
    quality,
    quality_sql,
    reconcile,
    reconcile_sql,
    refresh,
    reports,
    reports_sql,
    star,
    star_sql,
)

CASES = {
    "land_bronze": (medallion.land_bronze, medallion_sql.LAND_BRONZE),
    "clean_sales": (medallion.clean_sales, medallion_sql.CLEAN_SALES),
    "enrich_deliveries": (medallion.enrich_deliveries, medallion_sql.ENRICH_DELIVERIES),
    "fact_deliveries": (medallion.fact_deliveries, medallion_sql.FACT_DELIVERIES),
    "end_to_end_load": (medallion.end_to_end_load, medallion_sql.END_TO_END_LOAD),
    "fact_delivery_keys": (medallion.fact_delivery_keys, medallion_sql.FACT_DELIVERY_KEYS),
    "transformation_audit": (medallion.transformation_audit, medallion_sql.TRANSFORMATION_AUDIT),
    "dedup_sales_rows": (medallion.dedup_sales_rows, medallion_sql.DEDUP_SALES_ROWS),
    "sales_preview": (medallion.sales_preview, medallion_sql.SALES_PREVIEW),
    "clean_row_counts": (medallion.clean_row_counts, medallion_sql.CLEAN_ROW_COUNTS),
    "join_audit_counts": (medallion.join_audit_counts, medallion_sql.JOIN_AUDIT_COUNTS),
    "feed_row_counts": (medallion.feed_row_counts, medallion_sql.FEED_ROW_COUNTS),
    "land_sources": (ingest.land_sources, ingest_sql.LAND_SOURCES),
    "write_by_load_date": (ingest.write_by_load_date, ingest_sql.WRITE_BY_LOAD_DATE),
    "silver_load_history": (ingest.silver_load_history, ingest_sql.SILVER_LOAD_HISTORY),
    "extract_inventory": (ingest.extract_inventory, ingest_sql.EXTRACT_INVENTORY),
    "land_crm_accounts": (ingest.land_crm_accounts, ingest_sql.LAND_CRM_ACCOUNTS),
    "upsert_crm_accounts": (ingest.upsert_crm_accounts, ingest_sql.UPSERT_CRM_ACCOUNTS),
    "silver_csv_export": (ingest.silver_csv_export, ingest_sql.SILVER_CSV_EXPORT),
    "publish_kpi_views": (ingest.publish_kpi_views, ingest_sql.PUBLISH_KPI_VIEWS),
    "quarantine_sales": (quality.quarantine_sales, quality_sql.QUARANTINE_SALES),
    "quality_gate": (quality.quality_gate, quality_sql.QUALITY_GATE),
    "load_sales": (quality.load_sales, quality_sql.LOAD_SALES),
    "parse_sale_dates": (quality.parse_sale_dates, quality_sql.PARSE_SALE_DATES),
    "normalize_sale_text": (quality.normalize_sale_text, quality_sql.NORMALIZE_SALE_TEXT),
    "cast_sale_numbers": (quality.cast_sale_numbers, quality_sql.CAST_SALE_NUMBERS),
    "numeric_keys": (quality.numeric_keys, quality_sql.NUMERIC_KEYS),
    "drop_incomplete_sales": (quality.drop_incomplete_sales, quality_sql.DROP_INCOMPLETE_SALES),
    "duplicate_feed_report": (quality.duplicate_feed_report, quality_sql.DUPLICATE_FEED_REPORT),
    "trace_invoices": (reconcile.trace_invoices, reconcile_sql.TRACE_INVOICES),
    "invoice_versions": (reconcile.invoice_versions, reconcile_sql.INVOICE_VERSIONS),
    "crosswalk_conflicts": (reconcile.crosswalk_conflicts, reconcile_sql.CROSSWALK_CONFLICTS),
    "product_code_gaps": (reconcile.product_code_gaps, reconcile_sql.PRODUCT_CODE_GAPS),
    "match_crm_customers": (reconcile.match_crm_customers, reconcile_sql.MATCH_CRM_CUSTOMERS),
    "crm_receivables_vs_sales": (reconcile.crm_receivables_vs_sales, reconcile_sql.CRM_RECEIVABLES_VS_SALES),
    "dim_time": (star.dim_time, star_sql.DIM_TIME),
    "dim_depot": (star.dim_depot, star_sql.DIM_DEPOT),
    "fact_sales": (star.fact_sales, star_sql.FACT_SALES),
    "fact_route_events": (star.fact_route_events, star_sql.FACT_ROUTE_EVENTS),
    "fact_inventory": (star.fact_inventory, star_sql.FACT_INVENTORY),
    "unify_product_codes": (star.unify_product_codes, star_sql.UNIFY_PRODUCT_CODES),
    "stock_status": (star.stock_status, star_sql.STOCK_STATUS),
    "expiring_entries": (star.expiring_entries, star_sql.EXPIRING_ENTRIES),
    "stock_by_line": (star.stock_by_line, star_sql.STOCK_BY_LINE),
    "sales_by_region": (kpis.sales_by_region, kpis_sql.SALES_BY_REGION),
    "delivery_compliance_by_route": (kpis.delivery_compliance_by_route, kpis_sql.DELIVERY_COMPLIANCE_BY_ROUTE),
    "delivery_compliance_by_seller": (kpis.delivery_compliance_by_seller, kpis_sql.DELIVERY_COMPLIANCE_BY_SELLER),
    "product_totals": (kpis.product_totals, kpis_sql.PRODUCT_TOTALS),
    "quantity_by_month": (kpis.quantity_by_month, kpis_sql.QUANTITY_BY_MONTH),
    "weekly_report": (kpis.weekly_report, kpis_sql.WEEKLY_REPORT),
    "monthly_close_by_line": (kpis.monthly_close_by_line, kpis_sql.MONTHLY_CLOSE_BY_LINE),
    "top_products_by_line": (kpis.top_products_by_line, kpis_sql.TOP_PRODUCTS_BY_LINE),
    "seller_ranking": (kpis.seller_ranking, kpis_sql.SELLER_RANKING),
    "sales_growth_by_line": (kpis.sales_growth_by_line, kpis_sql.SALES_GROWTH_BY_LINE),
    "running_sales_ytd": (kpis.running_sales_ytd, kpis_sql.RUNNING_SALES_YTD),
    "new_customers_by_month": (kpis.new_customers_by_month, kpis_sql.NEW_CUSTOMERS_BY_MONTH),
    "redelivery_rate": (kpis.redelivery_rate, kpis_sql.REDELIVERY_RATE),
    "route_fuel_efficiency": (kpis.route_fuel_efficiency, kpis_sql.ROUTE_FUEL_EFFICIENCY),
    "delivery_lead_time": (kpis.delivery_lead_time, kpis_sql.DELIVERY_LEAD_TIME),
    "customer_sales_summary": (kpis.customer_sales_summary, kpis_sql.CUSTOMER_SALES_SUMMARY),
    "returns_by_product": (kpis.returns_by_product, kpis_sql.RETURNS_BY_PRODUCT),
    "vehicle_daily_load": (kpis.vehicle_daily_load, kpis_sql.VEHICLE_DAILY_LOAD),
    "late_sales_arrivals": (kpis.late_sales_arrivals, kpis_sql.LATE_SALES_ARRIVALS),
    "filter_by_entitlement": (governance.filter_by_entitlement, governance_sql.FILTER_BY_ENTITLEMENT),
    "regional_sales_for_user": (governance.regional_sales_for_user, governance_sql.REGIONAL_SALES_FOR_USER),
    "mask_product_prices": (governance.mask_product_prices, governance_sql.MASK_PRODUCT_PRICES),
    "mask_crm_contacts": (governance.mask_crm_contacts, governance_sql.MASK_CRM_CONTACTS),
    "access_audit": (governance.access_audit, governance_sql.ACCESS_AUDIT),
    "stock_coverage_days": (star.stock_coverage_days, star_sql.STOCK_COVERAGE_DAYS),
    "price_deviation_by_product": (kpis.price_deviation_by_product, kpis_sql.PRICE_DEVIATION_BY_PRODUCT),
    "weekly_sales_by_region": (kpis.weekly_sales_by_region, kpis_sql.WEEKLY_SALES_BY_REGION),
    "route_delay_trend": (kpis.route_delay_trend, kpis_sql.ROUTE_DELAY_TREND),
    "daily_stock_snapshot": (star.daily_stock_snapshot, star_sql.DAILY_STOCK_SNAPSHOT),
    "invoice_delivery_status": (kpis.invoice_delivery_status, kpis_sql.INVOICE_DELIVERY_STATUS),
    "receivables_by_executive": (reconcile.receivables_by_executive, reconcile_sql.RECEIVABLES_BY_EXECUTIVE),
    "refresh_cycle": (refresh.refresh_cycle, planning_sql.REFRESH_CYCLE),
    "executive_sales_credit": (planning.executive_sales_credit, planning_sql.EXECUTIVE_SALES_CREDIT),
    "depot_transfer_balance": (planning.depot_transfer_balance, planning_sql.DEPOT_TRANSFER_BALANCE),
    "stock_age_by_lot": (planning.stock_age_by_lot, planning_sql.STOCK_AGE_BY_LOT),
    "vehicle_trips": (planning.vehicle_trips, planning_sql.VEHICLE_TRIPS),
    "order_to_cash": (reports.order_to_cash, reports_sql.ORDER_TO_CASH),
    "sales_restatements": (reports.sales_restatements, reports_sql.SALES_RESTATEMENTS),
}
