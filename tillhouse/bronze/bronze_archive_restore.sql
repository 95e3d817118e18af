from every_archived
