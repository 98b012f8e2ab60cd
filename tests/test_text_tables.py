"""CSV inputs with awkward labels, and the small inspection helpers."""

import pytest

from weekcast.plans.ingest import import_csv_files
from weekcast.sources.storage import path_safe
from weekcast.sources.text_tables import preview_rows, read_csv_table, read_segment


def test_depot_csv_dialect(spark, tmp_path):
    # Made-up lookup rows: CRLF line ends, a quoted comma, accents, no final newline.
    text = 'depot_id,town,state\r\n1,"2001 AG. LOMAS, NORTE",SÚR\r\n2,2002 AG. PEÑA,"LOMAS, D.F."\r\n3,2003 AG. X,sur dc'
    path = tmp_path / "depots.csv"
    path.write_bytes(text.encode("utf-8"))
    rows = {r["depot_id"]: (r["town"], r["state"]) for r in read_csv_table(spark, str(path), "depot_towns").collect()}
    assert rows == {1: ("2001 AG. LOMAS, NORTE", "SÚR"), 2: ("2002 AG. PEÑA", "LOMAS, D.F."), 3: ("2003 AG. X", "sur dc")}


def test_demand_text_is_cast_tolerantly(spark, tmp_path):
    # Made-up delivery rows with a decimal and a non-numeric demand.
    head = "week,depot_id,channel_id,route_id,client_id,product_id,units_sold,pesos_sold,units_returned,pesos_returned,demand,recorded_at\n"
    body = "9,1,1,2,3,4,5,1.5,0,0.0,2.7,2026-03-03 10:00:00\n9,1,1,2,3,4,5,1.5,0,0.0,abc,2026-03-03 10:00:00\n"
    path = tmp_path / "d.csv"
    path.write_text(head + body, encoding="utf-8")
    demand = [r["demand"] for r in read_csv_table(spark, str(path), "deliveries").collect()]
    assert demand == [2, None]


def test_awkward_labels_get_distinct_folders():
    labels = ["SÚR, D.C.", "SUR DC", "sur dc", "Sierra Verde de Olmos", "a/b"]
    folders = [path_safe(x) for x in labels]
    assert len(set(folders)) == len(labels)
    assert all("/" not in f and "," not in f and " " not in f for f in folders)


def test_segment_scan_and_preview(spark, tmp_path):
    df = spark.createDataFrame([(i, "SÚR, D.C." if i % 2 else "NORTE") for i in range(50)], "id long, segment string")
    df.write.partitionBy("segment").parquet(str(tmp_path / "t"))
    one = read_segment(spark, str(tmp_path / "t"), "SÚR, D.C.")
    assert one.count() == 25
    assert [r["id"] for r in preview_rows(one, "id", 3).collect()] == [1, 3, 5]


def test_single_csv_file(spark, tmp_path):
    from weekcast.sources.sinks import write_single_csv

    df = spark.createDataFrame([(i, i / 10) for i in range(100)], "id long, demand double").repartition(4)
    target = tmp_path / "out.csv"
    write_single_csv(df, str(target))
    with pytest.raises(FileExistsError):
        write_single_csv(df.limit(0), str(target))
    assert target.is_file()
    lines = target.read_text(encoding="utf-8").splitlines()
    assert lines[0] == "id,demand" and len(lines) == 101
    # The local file system keeps a hidden checksum file beside each file.
    assert [p.name for p in tmp_path.iterdir() if not p.name.startswith(".")] == ["out.csv"]


def test_csv_columns_are_found_by_name_and_bad_records_kept_apart(spark, tmp_path):
    # Made-up records: other column order, an unknown column, line breaks and quotes in a town, empty and missing text.
    lines = [
        "state,note,depot_id,town",
        'NORTE,x,1," two\r\nlines, ""quoted"" "',
        'SÚR,,2,""',
        ",,3,",
        "NORTE,y,four,2001 AG. X",
        "NORTE,y,5",
    ]
    source = tmp_path / "csv"
    source.mkdir()
    (source / "depot_towns.csv").write_bytes("\n".join(lines).encode())
    (source / "deliveries.csv").write_text("demand,week,recorded_at\n2.7,9,2026-03-03T10:00:00.123456\nabc,9,\n,ten,\n")
    (source / "forecast_requests.csv").write_text("week,id\n10,7\n")
    out = str(tmp_path / "tables")
    rows = import_csv_files(spark, str(source), out).collect()
    depots = {r.depot_id: (r.town, r.state) for r in rows if r.source == "depots"}
    assert depots == {1: (' two\r\nlines, "quoted" ', "NORTE"), 2: ("", "SÚR"), 3: (None, None)}
    assert sorted((r.week, r.demand or 0, str(r.recorded_at)) for r in rows if r.source == "history") == [
        (9, 0, "None"),
        (9, 2, "2026-03-03 10:00:00.123456"),
    ]
    assert [(r.id, r.week, r.town) for r in rows if r.source == "requests"] == [(7, 10, None)]
    bad = [r.bad_record for r in spark.read.parquet(f"{out}/quarantine/depot_towns").collect()]
    assert sorted(bad) == ["NORTE,y,5", "NORTE,y,four,2001 AG. X"]
    assert [r.bad_record for r in spark.read.parquet(f"{out}/quarantine/deliveries").collect()] == [",ten,"]
