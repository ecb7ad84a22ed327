"""Hand-worked cases of the column expressions."""

import datetime as dt

from pyspark.sql import functions as F

from mailyard.functions import headers as H
from mailyard.functions.campaign import campaign_parts, clean_report_header, daily_spend
from mailyard.functions.mail import (
    bundle_link,
    file_key,
    first_url,
    html_link,
    mail_timestamp,
    member_table_name,
    sent_time_text,
    shared_link,
    url_file_name,
)


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("out")).first()["out"]


def test_mail_timestamp_forms(spark):
    utc = dt.timezone.utc
    cases = {
        "Thu, 2 Mar 2023 19:45:05 +0000 (UTC)": dt.datetime(2023, 3, 2, 19, 45, 5),
        "2 Mar 2023 19:45:05 +0530": dt.datetime(2023, 3, 2, 14, 15, 5),
        "Sat, 11 May 2024 02:45:59 +0100": dt.datetime(2024, 5, 11, 1, 45, 59),
        "Wed, 3 Apr 2024 09:47:31 -0500": dt.datetime(2024, 4, 3, 14, 47, 31),
        # No offset, and -0000, mean local time in Asia/Kolkata.
        "Thu, 28 Mar 2024 00:08:27 -0000": dt.datetime(2024, 3, 27, 18, 38, 27),
        "28 Mar 2024 00:08:27": dt.datetime(2024, 3, 27, 18, 38, 27),
        "Fri, 19-Jan-2024": None,
        "not a date": None,
        "Thu, 31 Feb 2023 10:00:00 +0000": None,
    }
    rows = spark.createDataFrame([(k,) for k in cases], "v string").select(
        "v", mail_timestamp(F.col("v")).alias("ts")
    ).collect()
    got = {r.v: r.ts for r in rows}
    for k, want in cases.items():
        assert got[k] == want, (k, got[k], want)
    assert utc


def test_sent_time_text(spark):
    assert one(spark, sent_time_text, "Wed, 3 Apr 2024 09:47:31 +0530") == "2024-04-03 09:47:31+05:30"
    assert one(spark, sent_time_text, "5 Jan 2024 05:31:03 +0000") == "2024-01-05 05:31:03+00:00"
    assert one(spark, sent_time_text, "5 Jan 2024 05:31:03 -0000") == "2024-01-05 05:31:03+05:30"
    assert one(spark, sent_time_text, "Fri, 19-Jan-2024") is None


def test_first_url(spark):
    assert one(spark, first_url, "Get <https://example.com/a/r.csv?s=1> or http://example.com/b") == (
        "https://example.com/a/r.csv?s=1"
    )
    assert one(spark, first_url, "no link here") is None
    assert one(spark, first_url, "see\n<<http://x.example/y>>\n") == "http://x.example/y"


def test_html_link(spark):
    body = '<a href="https://example.com/help">x</a> <a href="https://example.com/Sales.xlsx">y</a>'
    df = spark.createDataFrame([(body, " Sales ")], "b string, p string")
    assert df.select(html_link(F.col("b"), F.col("p"))).first()[0] == "https://example.com/Sales.xlsx"
    df = spark.createDataFrame([(body, "sales")], "b string, p string")
    assert df.select(html_link(F.col("b"), F.col("p"))).first()[0] is None


def test_bundle_link(spark):
    body = "Ready https://example.com/fi=\r\nle/9.zip<br> thanks"
    assert one(spark, bundle_link, body) == "https://example.com/file/9.zip"
    assert one(spark, bundle_link, "see your profile at https://example.com/file/1.zip") == "profile"
    assert one(spark, bundle_link, "nothing") is None


def test_shared_link(spark):
    body = '<p><a href="https://drive.example.org/file/d/1/view?usp=sharing">Open</a></p>'
    assert one(spark, shared_link, body) == "https://drive.example.org/file/d/1/view?usp=sharing"
    assert one(spark, shared_link, "none") is None


def test_file_identity_names(spark):
    assert one(spark, url_file_name, "https://example.com/a/%20r.xlsx?s=1%2F2") == "%20r.xlsx"
    import hashlib

    assert one(spark, file_key, "Store_Orders.csv") == hashlib.sha256("Store_Orders.csv".encode()).hexdigest()


def test_member_table_name(spark):
    assert one(spark, member_table_name, "flows/Daily_-_Orders_EMAIL_20240101.csv") == "Daily_Orders_EMAIL"
    assert one(spark, member_table_name, "flows/") is None
    assert one(spark, member_table_name, "summary.csv") is None


def test_split_campaign(spark):
    df = spark.createDataFrame(
        [("Base: Week 1 & Day 10",), ("Base Week 1",), ("a:b:c&d",), ("Base: Week 1 &Day 3",), (None,), ("x: w & d & e",)],
        "n string",
    )
    rows = {r.n: r for r in df.select("n", campaign_parts(F.col("n")).alias("p")).select("n", "p.*").collect()}
    assert (rows["Base: Week 1 & Day 10"].Week, rows["Base: Week 1 & Day 10"].Day) == (" Week 1 ", "Day10")
    assert rows["Base Week 1"].reason == "colon"
    assert rows["a:b:c&d"].reason == "colon"
    assert rows["Base: Week 1 &Day 3"].reason is None and rows["Base: Week 1 &Day 3"].Day == "Day3"
    assert rows[None].reason == "null_name"
    assert rows["x: w & d & e"].reason == "ampersand"


def test_daily_spend_truncates_exactly(spark):
    df = spark.createDataFrame([(49,), (50,), (155,), (0,), (9_999_999,)], "n long")
    got = [r[0] for r in df.select(daily_spend(F.col("n"), "0.02")).collect()]
    assert got == [0, 1, 3, 0, 199_999]
    got = [r[0] for r in df.select(daily_spend(F.col("n"), "0.14")).collect()]
    assert got == [6, 7, 21, 0, 1_399_999]


def test_clean_report_header(spark):
    assert one(spark, clean_report_header, "Sent_Cart: A-1") == "Sent_Cart_A_1"
    assert one(spark, clean_report_header, "Sent_Cart:A-1 x") == "Sent_Cart_A_1_x"


def test_clean_headers(spark):
    names = ["Goal 1 Conversions", "Cost (₹)", "30-Day Sales", "12 Weeks", "  !!  ", "cost_", "Date", "date"]
    df = spark.createDataFrame([(names,)], "c array<string>")
    got = df.select(H.clean_headers(F.col("c"))).first()[0]
    assert got == [
        "Goal_one_Conversions",
        "Cost_",
        "_30Day_Sales",
        "onetwo_Weeks",
        "col_5",
        "cost__2",
        "Date",
        "date_2",
    ]


def test_header_drops(spark):
    df = spark.createDataFrame(
        [(["", "A", "Message Title", "message"],), (["Unnamed: 0", "B"],), (["C", ""],), ([],)], "c array<string>"
    )
    out = df.select(
        H.drop_index_column(F.col("c")).alias("d"), H.index_column_dropped(F.col("c")).alias("x")
    ).collect()
    assert [r.d for r in out] == [["A", "Message Title", "message"], ["B"], ["C", ""], []]
    assert [r.x for r in out] == [True, True, False, False]
    kept = df.select(H.drop_containing(H.drop_index_column(F.col("c")), "Message")).first()[0]
    assert kept == ["A", "message"]
