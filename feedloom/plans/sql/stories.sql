-- The stories among the posts, valid or not.
SELECT * FROM (${posts}) WHERE source_name = 'stories'
