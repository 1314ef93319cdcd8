-- Image files inside a class folder with the class name and its 0-based index in code-point order.
WITH f AS (
  SELECT path, string_split(path, '/') AS parts FROM file_listing
), k AS (
  SELECT path, parts[len(parts) - 1] AS class, parts[len(parts)] AS name FROM f
  WHERE len(parts) - 1 >= 5 AND starts_with(path, '/')
), e AS (
  SELECT * FROM k WHERE contains(name, '.') AND lower(regexp_extract(name, '[.]([^.]*)$', 1)) IN ('jpg', 'jpeg', 'png')
), c AS (SELECT class, CAST(row_number() OVER (ORDER BY class) - 1 AS INTEGER) AS class_index FROM (SELECT DISTINCT class FROM e))
SELECT e.path, e.class, c.class_index FROM e JOIN c USING (class)
