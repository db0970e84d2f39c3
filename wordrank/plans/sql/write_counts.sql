SELECT CAST(cnt AS VARCHAR) || chr(9) || word AS line FROM word_totals
