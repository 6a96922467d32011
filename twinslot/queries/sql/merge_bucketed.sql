SELECT * FROM {{twice_merged_lines}}
