select * from every_key_problems
