-- The usable concentrations that a laboratory measured.
SELECT * FROM concentrations WHERE evidence = 'Laboratory Method'
