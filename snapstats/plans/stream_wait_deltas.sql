-- After all input has arrived the maintained table equals the batch wait deltas.
SELECT * FROM {{wait_event_deltas}} w
