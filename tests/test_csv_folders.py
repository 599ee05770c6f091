"""Real CSV files in folders load once each and end in reports. All files are made up for the tests."""

from stockroom.plans.ingest import LandingLoader
from stockroom.plans.master import load_times, run_from_folders
from stockroom.session import run_dir
from stockroom.sources.csv_folders import lines_of
from stockroom.sources.store import TableStore

FILES = {
    "customers/2025-01-01/a b+c%.csv": "customer_id,name,email,city,state,signup_date,phone\n"
                                        '1,"Lee, Ann",a@x.com,Rome,NY,2025-01-01,\n\nx,Bad,,,,,\n',
    "products/2025-01-01/p[1].csv": "product_id,product_name,price,category,supplier_id\n7,Lamp,2.5,Home,3\n",
    "suppliers/2025-01-01/s.csv": "supplier_id,supplier_name,contact_email,country\n3,Ace,,Italy\n",
    "sales/2025-01-01/d.csv": "sale_id,customer_id,product_id,quantity,sale_amount,sale_date,region\n"
                              "1,1,7,2.0,5.0,2025-01-01,North\n1,1,7,2.0,5.0,2025-01-01,North\n2,1,7,,5.0,2025-01-01,North\n",
}
LATER = {
    "customers/2025-02-01/z.csv": "phone,customer_id,name,email,city,state,signup_date,loyalty_tier\n"
                                  "55,1,Ann Lee,a@x.com,Oslo,NY,2025-01-01,gold\n",
    "sales/2025-02-01/empty.csv": "",
}


def put(root, files):
    for name, text in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)


def test_second_run_takes_only_new_files(spark, tmp_path):
    loader = LandingLoader(spark, run_dir(spark, "test-folders"))
    put(tmp_path, FILES)
    first = loader.load_folder(f"{tmp_path}/customers", "customers", base=str(tmp_path))
    assert first and loader.load_folder(f"{tmp_path}/customers", "customers", base=str(tmp_path)) is None
    # A file that was loaded before is not opened again: its new text has no effect.
    put(tmp_path, LATER | {"customers/2025-01-01/a b+c%.csv": "changed\n"})
    loader.load_folder(f"{tmp_path}/customers", "customers", base=str(tmp_path))
    rows = {r.file_name: r for r in loader.bronze("customers").collect()}
    old, new = rows["customers/2025-01-01/a b+c%.csv"], rows["customers/2025-02-01/z.csv"]
    assert (old.name, old.phone, old.loyalty_tier, old.line_no) == ("Lee, Ann", None, None, 2)
    assert (new.city, new.phone, new.loyalty_tier) == ("Oslo", "55", "gold") and len(rows) == 2
    assert [(r.line_no, r.reason) for r in loader.quarantine("customers").collect()] == [
        (4, "customer_id is not a valid bigint")]
    assert loader.load_folder(f"{tmp_path}/none", "products") is None
    loader.load_folder(f"{tmp_path}/sales", "sales")
    assert {r.file_name: r.rows_loaded for r in loader.manifest("sales").collect()} == {
        "2025-01-01/d.csv": 3}
    assert loader.all_rows(("customers", "sales")).count() == 5


def test_lines_keep_their_numbers_when_a_file_is_read_in_blocks(spark, tmp_path):
    put(tmp_path, {"big.csv": "".join(f"line {i}\n" for i in range(1, 3001)), "small.csv": "line 1\n"})
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        lines = lines_of(spark, [f"{tmp_path}/big.csv", f"{tmp_path}/small.csv"], str(tmp_path), f"{tmp_path}/copy")
        found = lines.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(found) == 3001 and all(r.line == f"line {r.line_no}" for r in found)


def test_whole_run_from_files(spark, tmp_path):
    put(tmp_path, FILES | LATER)
    folders = {feed: f"{tmp_path}/{feed}" for feed in ("customers", "products", "suppliers", "sales")}
    loader = LandingLoader(spark, run_dir(spark, "test-master"))
    store = TableStore(spark, run_dir(spark, "test-master-store"), "testmaster")
    runs = [{r.object_name: (r.layer, r.row_count) for r in run_from_folders(spark, folders, loader, store).collect()}
            for _ in range(2)]
    assert runs[0] == runs[1] and len(runs[0]) == 15
    assert runs[0]["customers_raw"] == ("bronze", 2) and runs[0]["sales_raw"] == ("bronze", 3)
    assert runs[0]["sales_clean"] == ("silver", 2) and runs[0]["sales_summary"] == ("gold", 1)
    assert store.read("silver", "customers_clean").first().city == "Oslo"


def test_load_times_follow_file_names(spark):
    names = ["a", "b/2025-03-01/x", "b/2025-03-01/y", "c/2025-01-01/z", "d/2025-99-01"]
    times = load_times(spark.createDataFrame([(n,) for n in names], "file_name string")).orderBy("load_ts").collect()
    assert [r.file_name for r in times] == names
    assert [r.load_ts.strftime("%F") for r in times[1:]] == ["2025-03-01"] * 4
