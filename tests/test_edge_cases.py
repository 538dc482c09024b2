"""Hand-built edge cases for sessions, funnel, attribution, anomalies, KPIs and the
tab-separated loader. Every row here is made up for the test."""

import datetime as dt
import os
from clickscope.operators.metrics import kpi_snapshot, top_products_by_lines, top_products_placeholder
from clickscope.sources import landing
from clickscope.sources.landing import read_tsv
from clickscope.sources.tables import EVENT_COLUMNS, SHOP_ORDERS_SCHEMA, SITE_EVENTS_SCHEMA
from clickscope.sparkenv import scratch_path

UTC = dt.timezone.utc
EVENTS_DDL = ("user_id long, timestamp timestamp, event_type string, product_id long, session_id string, "
              "device string, referrer string")
ORDERS_DDL = "order_id long, user_id long, timestamp timestamp, total_amount double"
PRODUCTS_DDL = "product_id long, category string, brand string, price double"
RUN = dt.datetime(2024, 2, 1, tzinfo=UTC)


def t(day, h, m=0, s=0, us=0):
    return dt.datetime(2024, 1, day, h, m, s, us, tzinfo=UTC)


def ev(spark, rows):
    return spark.createDataFrame(rows, EVENTS_DDL)


def day2(h, m=0, s=0):
    return dt.datetime(2024, 1, 2, h, m, s, tzinfo=UTC)


def _funnel_rows(spark, series):
    rows = []
    for cat, points in series.items():
        for day, rate in points:
            rows.append((cat, "mobile", "google", dt.date(2024, 1, day), 1, 1, 1, 1.0, rate))
    ddl = ("category string, device string, referrer string, event_date date, views long, adds long, "
           "purchases long, view_to_add_rate double, add_to_purchase_rate double")
    return spark.createDataFrame(rows, ddl)


def test_kpis_and_top_products(spark):
    events = ev(spark, [(1, t(1, h), "view", 1, None, "mobile", "google") for h in range(12)])
    orders = spark.createDataFrame([(1, 1, t(1, 1), 10.0), (2, 1, t(1, 2), 20.0), (3, 1, t(1, 3), None)], ORDERS_DDL)
    catalog = spark.createDataFrame([(1, "books", "brandA", 9.0)], PRODUCTS_DDL)
    k = kpi_snapshot(events, orders, RUN).first()
    assert (k.run_id, k.total_events, k.total_orders, k.total_revenue, k.average_order_value, k.conversion_rate) == \
        ("2024-02-01T00:00:00Z", 12, 3, 30.0, 10.0, 0.25)
    none = kpi_snapshot(events, orders.limit(0), RUN).first()
    assert (none.total_orders, none.total_revenue, none.average_order_value, none.conversion_rate) == (0, None, None, 0.0)
    assert kpi_snapshot(events.limit(0), orders, RUN).first().conversion_rate is None
    assert [tuple(r) for r in top_products_placeholder(orders, catalog).collect()] == [(1, "brandA", "books", 9.0, 3)]
    assert top_products_placeholder(orders.limit(0), catalog).count() == 0
    lines = spark.createDataFrame([(1, 1, 9, 1), (1, 2, 9, 1), (2, 1, 1, 1)],
                                  "order_id long, line_number int, product_id long, quantity int")
    assert [tuple(r) for r in top_products_by_lines(lines, catalog).collect()] == \
        [(9, None, None, None, 2), (1, "brandA", "books", 9.0, 1)]


def test_run_id_keeps_fractions_only_when_present(spark):
    from clickscope.operators.metrics import run_id_for
    assert run_id_for(dt.datetime(2024, 2, 1, tzinfo=UTC)) == "2024-02-01T00:00:00Z"
    assert run_id_for(dt.datetime(2024, 2, 1, 0, 0, 0, 120000, tzinfo=UTC)) == "2024-02-01T00:00:00.120Z"
    assert run_id_for(dt.datetime(2024, 2, 1, 0, 0, 0, 123456, tzinfo=UTC)) == "2024-02-01T00:00:00.123456Z"


def test_dirty_orders_file(spark):
    # A made-up orders drop with a short line, a long line, a bad time and an empty amount.
    text = ("order_id\tuser_id\ttimestamp\ttotal_amount\n"
            "1\t1\t2024-01-01T10:00:00\t10.5\n"
            "2\t1\t2024-01-01T11:00:00\n"
            "3\t2\t2024-01-01T12:00:00\t7.0\textra\n"
            "4\t2\tnot-a-time\t3.0\n"
            "5\t3\t2024-01-01T13:00:00\t\r\n")
    folder = scratch_path(spark, "dirty")
    os.makedirs(folder)
    with open(os.path.join(folder, "orders.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(text)
    df = read_tsv(spark, folder, SHOP_ORDERS_SCHEMA)
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [(1, 1, dt.datetime(2024, 1, 1, 10), 10.5), (4, 2, None, 3.0), (5, 3, dt.datetime(2024, 1, 1, 13), None)]
    assert df.count() == 3
    assert df.groupBy().sum("total_amount").first()[0] == 13.5


def test_event_columns_match_schema():
    assert EVENT_COLUMNS == [f.name for f in SITE_EVENTS_SCHEMA.fields][:-1]


def test_files_keep_their_rows_whatever_the_header_names(spark, tmp_path):
    from clickscope.sources.landing import load_catalog
    # Made-up files: one with an added column and another order, one that lacks a column.
    (tmp_path / "a.csv").write_text("sku\tPrice\tproduct_id\tbrand\tcategory\nx1\t2.5\t7\tAcme\ttoys\nbad\tline\n")
    (tmp_path / "b.csv").write_text("product_id\tcategory\tprice\n8\tbooks\t1\r\nproduct_id\tcategory\tprice\n")
    rows = load_catalog(spark, str(tmp_path)).select("product_id", "category", "brand", "price").collect()
    assert sorted(map(tuple, rows)) == [(7, "toys", "Acme", 2.5), (8, "books", None, 1.0)]


def test_drop_without_header_keeps_no_rows(spark):
    from clickscope.sources.landing import load_orders_drops, quarantine
    # A made-up drop whose header line never arrived.
    lines = spark.createDataFrame([(1, "d/orders.csv", 2, "1\t1\t2024-01-01T00:00:00\t1.0")],
                                  "line_id long, drop_name string, line_number int, line string")
    assert load_orders_drops(lines).count() == 0
    assert [r.reason for r in quarantine(lines).collect()] == ["field_count"]


def test_tsv_columns_are_matched_by_header_name(spark):
    from clickscope.sources.landing import load_catalog
    # A made-up catalog file whose header lists the columns in another order.
    text = ("price\tbrand\tproduct_id\tcategory\r\n"
            "9.5\tAcme\t7\ttoys\r\n"
            "\tNo Price\t8\t\r\n"
            "price\tbrand\tproduct_id\tcategory\n"
            "oops\tBad\tx9\tbooks\n")
    folder = scratch_path(spark, "permuted")
    os.makedirs(folder)
    with open(os.path.join(folder, "catalog.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(text)
    rows = sorted(map(tuple, load_catalog(spark, folder).collect()), key=str)
    assert rows == sorted([(7, "toys", "Acme", 9.5), (8, None, "No Price", None), (None, "books", "Bad", None)], key=str)


def test_lines_keep_their_numbers_in_split_files(spark, tmp_path):
    # Made-up drops: empty and long lines, a carriage return, a file without a last line end, an empty file.
    texts = {"a.csv": [f"line {i}" * (i % 7) for i in range(300)], "b.csv": ["x" * 900, "", "y\r", "", "é"], "c.csv": []}
    for name, lines in texts.items():
        end = "" if name == "b.csv" or not lines else "\n"
        (tmp_path / name).write_bytes(("\n".join(lines) + end).encode())
    settings = {"spark.sql.files.maxPartitionBytes": "100", "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = landing.lines_from_files(spark, str(tmp_path))
        assert landing.raw_lines(spark.read.text(str(tmp_path))).select("split").distinct().count() > 20
        rows = sorted((r["drop_name"].rsplit("/", 1)[1], r["line_number"], r["line"]) for r in found.collect())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert rows == [(name, i, line) for name, lines in texts.items() for i, line in enumerate(lines, 1)]
