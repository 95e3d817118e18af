select * from every_load_changes
