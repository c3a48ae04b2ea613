"""Streaming jobs that incrementally update warehouse tables as export files arrive.

Late records are never dropped, and the tables converge to the same result regardless of how the
input is batched, ordered or duplicated. Micro-batch n writes load n + 1 of each target table and
computes its changes against earlier loads only. Replays are therefore idempotent: a batch retried
after a failure finds the same changes and skips the tables it has already committed.
"""
