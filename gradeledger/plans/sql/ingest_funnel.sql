-- Table rows per term and fate.
SELECT term, fate, count(*) AS row_count FROM ($row_fates) GROUP BY ALL
