-- with: model_inputs
, qc AS (SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS cuts FROM cur),
cs AS (SELECT CAST(1 + len(list_filter(qc.cuts[2:len(qc.cuts) - 1], lambda c: c < cur.rating)) AS INTEGER) AS stratum FROM cur, qc),
b AS (
  SELECT CAST(i AS INTEGER) AS stratum, cuts[i] AS lower, cuts[i + 1] AS upper
  FROM qc, range(1, len(cuts)) r(i)
  UNION ALL SELECT 1, cuts[1], cuts[1] FROM qc WHERE len(cuts) = 1
)
SELECT b.stratum, b.lower, b.upper, (SELECT count(*) FROM cs WHERE cs.stratum = b.stratum) AS rows FROM b
