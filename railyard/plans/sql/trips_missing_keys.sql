-- Trip rows with a NULL wagon id or route id, copies included.
SELECT * FROM trips WHERE wagon_id IS NULL OR route_id IS NULL
