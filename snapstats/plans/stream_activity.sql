-- After all input has arrived the maintained table equals the whole load chart.
SELECT * FROM {{activity_by_class}} a
