"""The cube kept current from changes equals the one counted anew."""

import pytest

from moradia.operators import cleaning
from moradia.plans import summaries
from moradia.plans.cube_upkeep import cube_changes, current_cube, store_changes
from moradia.plans.indicators import enrich_projects
from moradia.sources.tables import read_raw


@pytest.mark.parametrize("folder_name", ["sf0001", "odd"])
def test_changes_give_the_cube_of_a_recount(spark, request, scratch, folder_name):
    folder = request.getfixturevalue(folder_name)
    rows = enrich_projects(cleaning.clean_projects(read_raw(spark, folder, "projetos")), read_raw(spark, folder, "municipios"))
    first = rows.where("id_projeto % 3 > 0 OR id_projeto IS NULL")
    # A programme disappears, others change their status, a third of the projects is new.
    gone = first.where("programa = 'Morar Melhor' OR id_projeto % 5 = 0")
    new = rows.where("id_projeto % 3 = 0").unionByName(first.where("programa <> 'Morar Melhor' AND id_projeto % 5 = 0").replace("Contratado", "Suspenso", "situacao"))
    store_changes(cube_changes(first, first.limit(0)), scratch, "1")
    for _ in range(2):
        store_changes(cube_changes(new, gone), scratch, "2")
    now = first.exceptAll(gone).unionByName(new)
    found, expected = current_cube(spark.read.parquet(scratch)), summaries.portfolio_cube(now)
    assert found.dtypes == expected.dtypes
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty() and not found.isEmpty()
