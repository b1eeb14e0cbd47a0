"""A job whose tasks fail once still writes exactly the undisturbed result.

Spark retries a failed task; the jobs must give the same rows when it does
(salts are a hash of the row, writes go through the commit protocol). The
check runs in its own Spark process whose master allows task retries.
"""

import os
import subprocess
import sys
import textwrap
from pathlib import Path

ROOT = Path(__file__).resolve().parent.parent

SCRIPT = textwrap.dedent(
    """
    import sys
    sys.path.insert(0, {root!r})
    from pyspark import TaskContext
    from pyspark.sql import SparkSession
    from moradia.operators import cleaning
    from moradia.sources.tables import read_raw, read_table, write_table

    spark = (SparkSession.builder.master("local[4,3]").config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "4").getOrCreate())
    folder, out = sys.argv[1], sys.argv[2]
    pagamentos = read_raw(spark, folder, "pagamentos").repartition(4)

    def fail_first_attempt(batches):
        # Simulates a lost executor: the first attempt of partition 1 dies mid-way.
        context = TaskContext.get()
        for i, batch in enumerate(batches):
            if context.partitionId() == 1 and context.attemptNumber() == 0 and i == 0:
                raise RuntimeError("simulated task loss")
            yield batch

    flaky = pagamentos.mapInPandas(fail_first_attempt, pagamentos.schema)
    projetos = read_raw(spark, folder, "projetos")
    # broadcast_rows=0 takes the shuffled, salted join that large project tables use.
    write_table(cleaning.clean_payments(flaky, projetos, broadcast_rows=0), out, "flaky")
    write_table(cleaning.clean_payments(pagamentos, projetos), out, "steady")
    key = lambda r: repr(tuple(r))
    flaky_rows = sorted(read_table(spark, out, "flaky").collect(), key=key)
    steady_rows = sorted(read_table(spark, out, "steady").collect(), key=key)
    print("ROWS", len(flaky_rows), flaky_rows == steady_rows)
    """
)


def test_clean_payments_survive_a_failed_task(sf0001, scratch):
    script = Path(scratch) / "retry_job.py"
    script.write_text(SCRIPT.format(root=str(ROOT)))
    result = subprocess.run(
        [sys.executable, str(script), sf0001, f"{scratch}/out"],
        capture_output=True, text=True, timeout=600, env=dict(os.environ),
    )
    assert result.returncode == 0, result.stderr[-3000:]
    line = [l for l in result.stdout.splitlines() if l.startswith("ROWS")][-1]
    count, same = line.split()[1:]
    assert int(count) > 0 and same == "True"
    assert "simulated task loss" in result.stderr
