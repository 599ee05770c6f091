"""Headers and long fields in quotes. All lines are made up for the test."""

from stockroom.sources.landing import FeedSpec, parse_lines


def test_quoted_headers_and_long_quoted_fields(spark):
    long = 'say ""hi"", ' * 2000
    lines = spark.createDataFrame([
        ("f.csv", "suppliers", 1, '"supplier_id","supplier_name",contact_email,"country"'),
        ("f.csv", "suppliers", 2, f'7,"{long}",,"Peru"')],
        "file_name string, feed string, line_no int, line string")
    good, bad = parse_lines(lines, FeedSpec.of("suppliers"))
    assert [(r.supplier_id, r.supplier_name, r.country) for r in good.collect()] == [(7, long.replace('""', '"'), "Peru")]
    assert bad.count() == 0
