"""DataFrame -> DataFrame building blocks used by the jobs in :mod:`reelrank.plans`."""
