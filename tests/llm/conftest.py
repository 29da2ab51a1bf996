"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tripstrata.llm import kneser_ney
from tripstrata.llm.queries import TOKENIZER
from tripstrata.llm.tokenizing import BroadcastTokenizer, get_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer(spark: SparkSession) -> BroadcastTokenizer:
    return BroadcastTokenizer.load(spark, get_tokenizer_path(TOKENIZER))


@pytest.fixture(scope="session")
def generated_texts(generated_data: str) -> dict[int, str]:
    table = pq.read_table(f"{generated_data}/documents.parquet").sort_by("doc_id")
    return {row["doc_id"]: row["text"] or "" for row in table.to_pylist()}


@pytest.fixture
def without_python_tasks(spark: SparkSession) -> Iterator[None]:
    """Fail if any physical plan executed during the test sends rows to a Python worker."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return list(
            spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
                status_store.executionsList()
            )
        )

    last_id = max(
        (execution.executionId() for execution in list_executions()), default=-1
    )
    yield
    plans = [
        execution.physicalPlanDescription()
        for execution in list_executions()
        if execution.executionId() > last_id
    ]
    assert plans
    assert not re.search("EvalPython|InArrow|InPandas", "".join(plans))


@pytest.fixture
def learned_texts(
    monkeypatch: pytest.MonkeyPatch,
) -> Callable[[Callable[[], object]], set[str]]:
    """Provide a helper that runs a callable up to model training and returns the first word of each training text."""

    class TrainingIntercepted(Exception):
        pass

    def fake_train(texts_df, *args):
        raise TrainingIntercepted({row.text.split()[0] for row in texts_df.collect()})

    def capture_first_words(action: Callable[[], object]) -> set[str]:
        with pytest.raises(TrainingIntercepted) as exc_info:
            action()
        return exc_info.value.args[0]

    monkeypatch.setattr(kneser_ney, "train", fake_train)
    return capture_first_words
