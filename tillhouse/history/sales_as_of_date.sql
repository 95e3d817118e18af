select * from versions_sales
where valid_from <= date '2024-11-15' and (valid_to is null or valid_to > date '2024-11-15')
