SELECT id, name, component FROM vertices JOIN components USING (id)
