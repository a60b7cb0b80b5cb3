SELECT article_id, seg, pos, token, is_candidate FROM tokens JOIN stored_news USING (doc) WHERE seg >= 0
