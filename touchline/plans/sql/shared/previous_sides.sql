-- Which side of which match each of the prefixes p1 to p4 stands for.
SELECT match_id, 'p' || side AS prefix, previous_id, previous_side FROM previous_matches
UNION ALL
SELECT match_id, 'p' || (side + 2), previous_id, 3 - previous_side FROM previous_matches
