SELECT grade, CASE WHEN score <= 13 THEN 'A' WHEN score <= 27 THEN 'B' ELSE 'C' END AS earned_grade,
    count(*) AS num_records, grade = earned_grade AS agrees
FROM stripped_records
WHERE grade IN ('A', 'B', 'C') AND score IS NOT NULL
GROUP BY grade, earned_grade
