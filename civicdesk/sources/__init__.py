"""Readers and writers: input tables, fetched JSON records, the partitioned
request table, the raw archive and the paged API source."""
