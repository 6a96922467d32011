import pytest

from tests.helpers import (
    NOON,
    to_multiset,
    make_table_config,
    page,
    make_poll,
    rows,
    write_inputs,
)
from twinslot.cli import main


def test_jobs_run_sequentially_on_same_store(spark, store, data_root, capsys):
    def run_cli(*args):
        main(
            ["--store", store.root, "--inputs", str(data_root / "sf0.001"), *args],
            spark,
        )
        return capsys.readouterr().out

    run_cli("init")
    assert run_cli("bucket", "blue.bkpf", "2") == "version 2: blue.bkpf\n"
    assert "admin.table_config" in run_cli("setup")
    assert run_cli("nightly") == (
        "version 4: admin.delta_days, admin.load_marks, admin.settled_extracts, "
        "blue.bkpf, blue.csks, report.import\n"
    )
    assert store.current().table("blue.bkpf").buckets == 2
    assert "BKPF" in run_cli("show", "report.import")
    run_cli("revert")
    assert store.current().tables == store.version(3).tables
    assert run_cli("history").count("\n") == 5

    with pytest.raises(SystemExit, match="unknown tables: nothing"):
        run_cli("correct", "nothing")
    with pytest.raises(SystemExit, match="a store already"):
        run_cli("init")


def test_new_table_is_discovered_set_up_and_imported(spark, store, tmp_path, caplog):
    table_names = ("RATE", "KEYLESS")
    report = {
        "finish": "2026-03-15T01:00",
        "status": [{"name": n, "status": "OK"} for n in table_names],
    }
    base_definition = {
        "site_id": 1,
        "fetched_at": NOON,
        "definition": "CODE CHAR(3), AMOUNT DECIMAL(5,1)",
    }
    input_dir = write_inputs(
        tmp_path,
        status_polls=[make_poll(1, report)],
        table_config=[make_table_config(1, "OLD", enabled=False)],
        table_defs=[
            {
                **base_definition,
                "def_id": 1,
                "table_name": "RATE",
                "keys_payload": "CODE",
            },
            {**base_definition, "def_id": 2, "table_name": "KEYLESS"},
        ],
        api_pages=[
            page([{"code": "a", "amount": "2.5"}], 1, n, len(n)) for n in table_names
        ],
    )
    for job_args in (
        ["discover"],
        ["configure", *table_names, "--enabled"],
        ["setup"],
        ["nightly"],
    ):
        main(["--store", store.root, "--inputs", input_dir, *job_args], spark)
    assert spark.table("public_rate").dtypes[-1] == ("amount", "decimal(5,1)")
    assert rows(spark.table("public_rate")) == to_multiset((1, "a", 2.5))
    assert "blue.keyless" not in store.current().tables
    assert "keyless is refused: it has no key" in caplog.text
