import datetime as dt
import os

from vigil.sources import files, kev, url_feed


def write(path, text, newline=""):
    with open(path, "w", newline=newline, encoding="utf-8") as f:
        f.write(text)


def test_catalog_csv_keeps_quoted_newlines_and_extra_columns(spark, scratch):
    # A made-up two-record catalog file.
    path = os.path.join(scratch, "kev.csv")
    write(path, 'cveID,vendorProject,product,vulnerabilityName,dateAdded,shortDescription,'
                'requiredAction,dueDate,knownRansomwareCampaignUse,notes,cwes\n'
                'CVE-1,Acme ,Box,"Name, with comma",2024-01-02,"multi\nline ""quoted""",'
                'Do it,01/05/2024,Unknown,,CWE-1\n'
                ' CVE-2,N/A,,x,TBD,d,a,,Known,n,\n')
    rows = files.read_kev_csv(spark, path, dt.date(2026, 3, 1))
    parsed = sorted(kev.parse_kev_rows(rows).collect(), key=lambda r: r.row_no)
    assert [r.row_no for r in parsed] == [1, 2]
    assert parsed[0].short_description == 'multi\nline "quoted"'
    assert parsed[0].due_date == dt.date(2024, 1, 5) and parsed[0].vendor_project == "Acme "
    assert parsed[1].cve_id == " CVE-2" and parsed[1].vendor_project is None
    assert parsed[1].date_added is None


def test_lines_of_a_large_file_are_numbered_through_over_several_tasks(spark, scratch):
    os.makedirs(f"{scratch}/down/url_feed/2026-01-02")
    write(f"{scratch}/down/url_feed/2026-01-02/big.txt", "".join(f"line {i} {'x' * (i % 50)}\r\n" for i in range(1, 4001)))
    write(f"{scratch}/down/url_feed/2026-01-02/a b+.txt", "one\n\nthree")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = files.read_feed_downloads(spark, f"{scratch}/down")
        assert lines.rdd.getNumPartitions() > 3
        found = {(r.file_name, r.line_no): (r.run_date, r.line) for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    day = dt.date(2026, 1, 2)
    assert found == {("url_feed/2026-01-02/big.txt", i): (day, f"line {i} {'x' * (i % 50)}\r") for i in range(1, 4001)} | {
        ("url_feed/2026-01-02/a b+.txt", i): (day, line) for i, line in ((1, "one"), (2, ""), (3, "three"))}
