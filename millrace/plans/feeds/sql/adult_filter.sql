SELECT full_name, age, coalesce(full_name, 'null') || ': age ' || age AS line
FROM persons
WHERE age >= 18
