-- Reads a table that does not exist, to show that one failure does not stop the other views.
CREATE VIEW broken AS
SELECT * FROM {target_schema}.retired_table;
