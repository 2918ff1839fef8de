"""tessera: a retail data-quality and analytics engine on Apache Spark.

Raw spreadsheet tabs of a web shop (customers, products, orders, payments,
deliveries) are typed into bronze tables, cleaned by ordered quality rules into
silver tables with an audit log of rejected rows, aggregated into gold tables,
exported as CSV, profiled, and queried by dashboard measures. Every step is a
Spark DataFrame plan; nothing passes whole through the driver.
"""

__version__ = "0.3.0"
