-- with: tuning_inputs
SELECT g.lam, count(*) AS rows, sqrt(avg((e.rating - (mu2.mu + i.R / (i.n + g.lam))) ^ 2)) AS rmse
FROM Te e JOIN (SELECT movie_id, count(*) AS n, sum(rating - mu2.mu) AS R FROM Ti, mu2 GROUP BY movie_id) i USING (movie_id),
     grid g, mu2
GROUP BY g.lam
