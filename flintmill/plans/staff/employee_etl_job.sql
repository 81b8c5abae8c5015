SELECT employee_id, concat_ws(' ', first_name, second_name) AS name,
       floor_no::BIGINT * 21 AS steps_to_desk
FROM employees
