"""Declared schemas of every entity the jobs read, as Spark DDL strings.

Inputs are read with these schemas instead of inferring them, so a changed
or extra column in a source cannot silently change a result.
"""

from __future__ import annotations

SHOPPERS = (
    "customer_id BIGINT, first_name STRING, email STRING, country STRING")

PURCHASES = (
    "order_id BIGINT, customer_id BIGINT, order_date TIMESTAMP_NTZ, total_amount DECIMAL(12,2)")

PURCHASE_LINES = (
    "order_id BIGINT, product_id BIGINT, quantity INT, unit_price DECIMAL(12,2)")

PRODUCTS = (
    "product_id BIGINT, product_name STRING, category STRING, list_price DECIMAL(12,2)")

LOGIN_HISTORY = (
    "customer_id BIGINT, login_date TIMESTAMP_NTZ, ip_address STRING")

CAMPAIGN_ENGAGEMENT = (
    "CustomerID BIGINT, CampaignID BIGINT, Engagement STRUCT<Opens: BIGINT, Clicks: BIGINT>, "
    "Interactions ARRAY<STRUCT<InteractionID: BIGINT, Timestamp: STRING, Channel: STRING, "
    "Action: STRING>>")

SUPPORT_TICKETS = (
    "TicketID BIGINT, CustomerID BIGINT, Timestamp STRING, "
    "Issue STRUCT<Status: STRING, Category: STRING, Description: STRING>")

SALES_ARCHIVE = (
    "order_id BIGINT, customer_id BIGINT, order_date TIMESTAMP_NTZ, product_id BIGINT, "
    "quantity INT, unit_price DECIMAL(12,2), sales_amount DECIMAL(23,2), order_year INT, "
    "order_month INT")

CAMPAIGNS = (
    "campaign_id BIGINT, campaign_name STRING, start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ")

SIGNIN_ATTEMPTS = (
    "attempt_id BIGINT, customer_id BIGINT, attempt_time TIMESTAMP_NTZ, ip_address STRING, "
    "outcome STRING")

# The seven columns every sales line carries, current or archived.
SALES_LINE = (
    "order_id BIGINT, customer_id BIGINT, order_date TIMESTAMP_NTZ, product_id BIGINT, "
    "quantity INT, unit_price DECIMAL(12,2), sales_amount DECIMAL(23,2)")

BY_NAME = {
    "shoppers": SHOPPERS,
    "purchases": PURCHASES,
    "purchase_lines": PURCHASE_LINES,
    "products": PRODUCTS,
    "login_history": LOGIN_HISTORY,
    "campaign_engagement": CAMPAIGN_ENGAGEMENT,
    "support_tickets": SUPPORT_TICKETS,
    "sales_archive": SALES_ARCHIVE,
    "campaigns": CAMPAIGNS,
    "signin_attempts": SIGNIN_ATTEMPTS,
}

# The seven inputs of the publishing run, in reading order.
PUBLISH_INPUTS = ("shoppers", "purchases", "purchase_lines", "products", "login_history",
                  "campaign_engagement", "support_tickets")
