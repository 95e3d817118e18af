select * from (
    select customer_key, unnest(['gender', 'age', 'continent', 'country']) as column_name,
        unnest([v.gender, v.age::varchar, v.continent, v.country]) as stored_value,
        unnest([c.gender, c.age::varchar, c.continent, c.country]) as source_value, valid_from
    from current_customer c join versions_customer v using (customer_key) where valid_to is null
) where stored_value is distinct from source_value
