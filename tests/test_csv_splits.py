"""Large CSV files are read by several tasks unless a field holds a line break."""

import pytest

from moradia.schemas import MUNICIPIOS
from moradia.sources.csv import read_csv_table

HEADER = "id_municipio,nome_municipio,uf\n"


@pytest.mark.parametrize("odd_row, tasks", [('7,"São ""João"", o Velho",SP\n', 2), ('7,"São\nJoão",SP\n', 1), ('7,"São\rJoão",SP\n', 1)])
def test_files_are_split_if_every_record_is_a_line(spark, scratch, request, odd_row, tasks):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    request.addfinalizer(lambda: spark.conf.set("spark.sql.files.maxPartitionBytes", before))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    rows = [f"{i},Município {i},RJ\n" for i in range(100, 10_100)]
    with open(f"{scratch}/m.csv", "w", encoding="utf-8", newline="") as out:
        out.write(HEADER + "".join(rows[:5000]) + odd_row + "".join(rows[5000:]))
    df = read_csv_table(spark, f"{scratch}/m.csv", MUNICIPIOS)
    assert (df.rdd.getNumPartitions() > 1) == (tasks > 1)
    found = {r.id_municipio: (r.nome_municipio, r.uf) for r in df.collect()}
    assert len(found) == 10_001 and found[10_099] == ("Município 10099", "RJ")
    assert found[7][0].startswith("São") and "João" in found[7][0] and found[7][1] == "SP"
