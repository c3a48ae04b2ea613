"""Test that jobs return the same rows after losing shuffle output, as on executor failure."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from martwright.llm import queries
from tests.support import assert_same_rows, collect_rows

# Spark aborts a stage after four consecutive failed attempts.
NUM_FAILURES = 3


@pytest.mark.parametrize(
    "job",
    [
        queries.near_duplicate_vectors,
        queries.near_duplicate_texts,
        queries.repeated_passages,
        queries.token_stream,
        queries.training_sequences,
        queries.document_shards,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, sample_dir, many_partitions, job
):
    jvm_context = spark.sparkContext._jsc.sc()
    scheduler = jvm_context.dagScheduler()
    host = jvm_context.env().blockManager().blockManagerId().host()
    initial_job_count = scheduler.numTotalJobs()
    expected = collect_rows(job(spark, sample_dir))
    jobs_per_run = scheduler.numTotalJobs() - initial_job_count

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: collect_rows(job(spark, sample_dir)))
        for failure_number in range(1, NUM_FAILURES + 1):
            fail_after_job = (
                initial_job_count
                + jobs_per_run
                + jobs_per_run * failure_number // (NUM_FAILURES + 1)
            )
            while scheduler.numTotalJobs() <= fail_after_job and not future.done():
                wait([future], timeout=0.01)
            scheduler.workerRemoved("worker", host, "lost for the test")
        assert_same_rows(future.result(), expected)
