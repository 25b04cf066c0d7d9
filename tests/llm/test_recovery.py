"""Test that results are unchanged when tasks fail partway through and are retried."""

from pyspark import TaskContext

from countylens.llm.packing import SequenceLimits, pack_texts
from countylens.llm.sharding import shuffle_into_shards
from countylens.llm.token_store import TokenStore
from countylens.llm.tokens import Encoder
from tests.llm.corpus import documents, random_text


def with_flaky_tasks(df):
    """Return the same rows from tasks that fail once after partial output and reverse each batch on retry."""

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch[:5]
                raise RuntimeError("made to fail")
            yield batch[::-1]

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_positions_are_deterministic_across_task_retries(spark, tmp_path):
    def collect_outputs(docs_df, run_name):
        output_dfs = [
            pack_texts(docs_df, Encoder(0), SequenceLimits(64, 8, 64)),
            shuffle_into_shards(docs_df, str(tmp_path / run_name / "shards"), 2),
            TokenStore(spark, str(tmp_path / run_name / "tokens"))
            .write(docs_df, Encoder(0))
            .documents(),
        ]
        return [sorted(df.collect(), key=repr) for df in output_dfs]

    docs_df = documents(spark, [(i, random_text(i % 20, i)) for i in range(90)]).select(
        "doc_id", "text"
    )
    assert collect_outputs(with_flaky_tasks(docs_df), "retried") == collect_outputs(
        docs_df, "plain"
    )
