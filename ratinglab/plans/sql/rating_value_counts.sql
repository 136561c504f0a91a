-- with: model_inputs
SELECT rating, count(*) AS ratings, count(*) / (SELECT count(*) FROM cur) AS share FROM cur GROUP BY rating
