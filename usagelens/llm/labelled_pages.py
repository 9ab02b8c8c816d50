"""Small web pages in which the main text is marked, for the extraction model.

``data-main`` marks an element that holds main text, ``data-other`` one that
doesn't; what is inside has the mark of its nearest marked element. The pages
and their words are made up. They show how common page layouts name their parts.
"""

PAGES = (
    """<body data-other><header class="site-header"><a href="/">Home</a></header>
    <nav class="menu main-menu"><ul><li><a href="/a">News</a></li><li><a href="/b">Sport</a></li></ul></nav>
    <article class="post" data-main><h1 class="title">A title</h1><p>Some text.</p><p>More text.</p>
    <aside class="related" data-other><h3>Related</h3><a href="/c">Another one</a></aside></article>
    <footer class="site-footer"><p>Copyright</p></footer></body>""",
    """<body data-other><div id="cookie-notice" class="cookie banner notice"><p>We use cookies.</p>
    <button>Accept</button></div><div id="navbar" class="nav navigation"><a href="/a">Start</a></div>
    <main id="content" data-main><h1>A title</h1><h2>A part</h2><p>Some text.</p><ul><li>One</li></ul>
    <blockquote>Quoted</blockquote></main><div id="sidebar" class="sidebar widget"><p>About us</p></div>
    <div id="footer" class="footer"><p>Imprint</p></div></body>""",
    """<body data-other><div class="top topbar header"><form class="search"><p>Search</p></form></div>
    <div class="article content entry" data-main><h1 class="headline">A title</h1><p>Text.</p><pre>Code</pre>
    <div class="share social" data-other><a href="/x">Share</a></div></div>
    <section id="comments" class="comments comment-list"><h3>Comments</h3><div class="comment"><p>I agree.</p></div>
    <div class="comment reply"><p>So do I.</p></div><form class="comment-form respond"><p>Reply</p></form></section>
    <footer><p>Contact</p></footer></body>""",
    """<body data-other><div class="ad ads advert"><p>Buy now</p></div><div class="breadcrumb breadcrumbs">
    <a href="/">Home</a></div><article data-main><header><h1>A title</h1></header><p>Text.</p><p>Text.</p>
    <figure><figcaption>A picture</figcaption></figure><div class="ad advertisement sponsored promo" data-other>
    <p>Offer</p></div><p>Text.</p><section class="comments discussion" data-other><h2>Readers</h2><p>Nice.</p></section>
    </article><aside class="side sidebar"><p>Popular</p></aside><nav class="pagination pager"><a href="/2">2</a></nav></body>""",
    """<body data-other><div role="banner" class="masthead"><a href="/">Logo</a></div>
    <div role="navigation" class="menu"><a href="/a">A</a></div><div role="main" class="story body text" data-main>
    <h1>A title</h1><p>Text.</p><h2>Part</h2><p>Text.</p><table><tr><td>Cell</td></tr></table></div>
    <div role="complementary" class="newsletter subscribe signup"><p>Our letter</p></div>
    <div class="popup modal consent gdpr alert"><p>Your consent</p></div>
    <div role="contentinfo" class="legal copyright"><p>Terms</p></div></body>""",
    """<body data-other><header><h1>Site name</h1><p>Our motto</p></header><nav><a href="/a">A</a></nav>
    <article data-main><h2>A title</h2><p>Text.</p></article><footer><p>Imprint</p></footer></body>""",
    """<body data-other><header class="page-header"><h1>Site name</h1></header><div class="post" data-main>
    <h1>A title</h1><p>Text.</p></div><div class="footer"><p>Imprint</p></div></body>""",
    """<body data-main><h1>A title</h1><p>Text.</p><p>Text.</p></body>""",
    """<body data-main><p>Text.</p><hr><p>Text.</p><nav class="toc" data-other><a href="#1">1</a></nav></body>""",
    """<body data-other><aside><p>Notice</p></aside><form><p>Log in</p></form><nav><a href="/a">A</a></nav>
    <main data-main><article><h1>A title</h1><p>Text.</p></article></main><dialog class="notice"><p>New</p></dialog>
    <footer><ul><li><a href="/b">Help</a></li></ul></footer></body>""",
    """<body data-main><header data-other><a href="/">Home</a></header><div><h1><a href="/t">A title</a></h1><p>Text.</p>
    <p><a href="/u">A source</a></p><ul><li><a href="/v">A source</a></li><li><a href="/w">Another</a></li></ul></div>
    <footer data-other><p>Imprint</p></footer></body>""",
    """<body data-main><nav data-other><a href="/a">A</a><a href="/b">B</a></nav><section><h1>A title</h1><p>Text.</p></section>
    <div data-other><a href="/a">A</a><a href="/b">B</a></div><aside data-other><p>Popular</p></aside><footer data-other>Imprint</footer></body>""",
    """<body data-main><div class="header" data-other><p>Site name</p></div><h1>A title</h1><p>Text.</p><p>Text.</p>
    <ol><li><a href="/v">A source</a></li></ol><div class="footer" data-other><p>Imprint</p></div></body>""",
    """<body data-main><header data-other><p>Our motto</p></header><nav data-other><ul><li><a href="/a">A</a></li></ul></nav>
    <div class="page wrapper container"><h2>A title</h2><p>Text.</p><div class="ad" data-other>Offer</div><p>Text.</p></div>
    <div class="sidebar" data-other><p>Popular</p></div><footer data-other><p>Imprint</p></footer></body>""",
    """<body data-other><div class="page wrapper container"><header><h1>Site name</h1></header><article data-main><h1>A title</h1>
    <p>Text.</p><p><a href="/u">A source</a></p></article><footer><p>Imprint</p></footer></div></body>""",
    """<body data-other><div><p>Welcome</p></div><article data-main><h1>A title</h1><p>Text.</p></article>
    <div><p>Write to us</p></div></body>""",
    """<body data-other><p>Welcome</p><div class="content" data-main><h1>A title</h1><p>Text.</p></div></body>""",
)
